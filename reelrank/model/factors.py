"""Matrix factorization model: the dot product of user and item vectors predicts a rating."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from reelrank import defaults
from reelrank.functions.columns import compute_once
from reelrank.functions.vectors import dot


def infer_rank(factors: DataFrame) -> int:
    """Return the length of the ``features`` arrays, or the default rank if there are no rows."""
    first_row = factors.select(size("features")).first()
    return first_row[0] if first_row else defaults.RANK


@dataclass(frozen=True)
class FactorModel:
    """User factors (user_id, features) and item factors (item_id, features), with 64-bit ids."""

    users: DataFrame
    items: DataFrame
    rank: int

    @classmethod
    def from_vectors(cls, users: DataFrame, items: DataFrame) -> "FactorModel":
        return cls(users, items, infer_rank(items))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        return cls.from_vectors(
            spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items")
        )

    def save(self, path: str) -> None:
        self.users.write.parquet(f"{path}/users")
        self.items.write.parquet(f"{path}/items")

    def vectors(self) -> DataFrame:
        """Return the union of the user and item factors, keyed by ``side`` and ``id``."""
        users, items = (
            factors.select(lit(side).alias("side"), "*").withColumnRenamed(
                f"{side}_id", "id"
            )
            for side, factors in (("user", self.users), ("item", self.items))
        )
        return users.unionByName(items)

    def predict(
        self, df: DataFrame, *of_user: str, of_item: Sequence[str] = ()
    ) -> DataFrame:
        """Add an unclipped ``score`` column, which is null if the user or item is unknown.

        ``of_user`` and ``of_item`` name extra user and item columns to include in the same joins.
        """
        users = self.users.select("user_id", col("features").alias("_user"), *of_user)
        items = self.items.select("item_id", col("features").alias("_item"), *of_item)
        joined = df.join(users, "user_id", "left").join(items, "item_id", "left")
        score = compute_once(score=dot("_user", "_item", self.rank))
        return joined.select(*df.columns, *of_user, *of_item, score)
