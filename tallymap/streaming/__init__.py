"""Election night streaming: update tables as files arrive, processing each exactly once regardless of lateness."""
