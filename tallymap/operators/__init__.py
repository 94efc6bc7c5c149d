"""Domain-agnostic operators that stay parallel under heavy data skew."""
