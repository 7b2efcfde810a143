"""Configuration for an application run."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from reelrank import defaults
from reelrank.functions.links import DEFAULT_SITE_URLS, SiteUrls
from reelrank.operators.ratings import Split, TrainOn, split_day, temporal_split
from reelrank.operators.sessions import KeepMode


@dataclass(frozen=True)
class Settings:
    cutoff: date = (
        defaults.CUTOFF_DATE
    )  # start of the rating date range; determines the split date
    train_on: TrainOn = "earliest"
    keep: KeepMode = (
        "last"  # which submissions to keep when a session rates a movie more than once
    )
    n: int = defaults.N_RECOMMENDATIONS
    k: int = defaults.N_CANDIDATES
    sites: SiteUrls = DEFAULT_SITE_URLS

    def split(self, ratings: DataFrame) -> Split:
        return temporal_split(ratings, split_day(self.cutoff), self.train_on)
