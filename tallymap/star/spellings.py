"""Match key lookups for low-cardinality name columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymap.functions.text import match_key
from tallymap.model import PLACE_KEY, PLACE_SPELLING
from tallymap.operators.joins import equi_join, materialize_and_check_broadcast

_KEY_OF = dict(zip(PLACE_SPELLING, PLACE_KEY), office="office_key")


class MatchKeys:
    """Key lookup tables for ``spellings``, whose columns are any of ``municipality``, ``place_name`` and ``office``."""

    def __init__(self, spellings: DataFrame):
        self._dictionaries = {
            column: materialize_and_check_broadcast(
                spellings.select(column)
                .distinct()
                .withColumn(_KEY_OF[column], match_key(column))
            )
            for column in spellings.columns
        }

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the match key columns to ``df`` without a shuffle. Every name in ``df`` must appear in ``spellings``.

        Each column uses a broadcast join if its lookup table is small enough; otherwise its keys are computed per row.
        """
        for column, (key_lookup, can_broadcast) in self._dictionaries.items():
            if can_broadcast:
                df = equi_join(df, F.broadcast(key_lookup), [column], null_safe=True)
            else:
                df = df.withColumn(_KEY_OF[column], match_key(column))
        return df
