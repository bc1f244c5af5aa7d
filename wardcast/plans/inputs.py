"""The study's inputs as DataFrames, read from one folder of Parquet tables.

`Inputs` reads each table at most once per job and derives the silver and side tables
with the library's operators. Queries use it so that each reads only what it needs. Tables that
many queries need are stored once and found again while the inputs stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardcast.operators.cleaning import clean_transactions
from wardcast.operators.features import build_feature_table
from wardcast.operators.side_tables import (
    facility_count,
    guests_by_year,
    locate_places,
    residents_from_rows,
)
from wardcast.plans import stored
from wardcast.session import configure
from wardcast.sources.tables import scan_table
from wardcast.sources.versions import WHOLE, shared_catalogue, write_part


TABLES = ("deals", "lodgings", "stations", "milestones", "resident_files", "guest_cells")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Make `df` the current version of the named table in the session's catalogue, and return it read back."""
    catalogue = shared_catalogue(df.sparkSession)
    catalogue.publish({name: {WHOLE: write_part(df, name)}})
    return catalogue.table(name)


class Inputs:
    """Tables of one data folder: raw deals, lodgings, stations, milestones, resident and guest rows."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = configure(spark)
        self.base = base

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.base, name)

    @cached_property
    def deals(self) -> DataFrame:
        return self.table("deals")

    @cached_property
    def state(self) -> str:
        return stored.input_state(self.spark, self.base, TABLES)

    def stored(self, make: Callable[[], Sequence[DataFrame]], *names: str) -> list[DataFrame]:
        """Tables stored from these inputs under the given names; `make` returns them if there are none."""
        return stored.find_or_make(self.spark, self.state, make, *names)

    @cached_property
    def silver(self) -> DataFrame:
        """The stored silver deals, or the cleaned raw ones if silver was not stored yet."""
        found = stored.find(self.spark, self.state, "silver_deals")
        return found[0] if found else clean_transactions(self.deals)

    def store_silver(self) -> DataFrame:
        """The stored silver deals, which become the current version of the table `silver_deals`."""
        silver = self.stored(lambda: [clean_transactions(self.deals)], "silver_deals")[0]
        [path] = stored.paths(self.spark, self.state, "silver_deals")
        shared_catalogue(self.spark).publish({"silver_deals": {WHOLE: path}})
        return silver

    @cached_property
    def milestones(self) -> DataFrame:
        return self.table("milestones")

    @cached_property
    def stations(self) -> DataFrame:
        return self.table("stations")

    @cached_property
    def guests(self) -> DataFrame:
        return guests_by_year(self.table("guest_cells"))

    @cached_property
    def residents(self) -> DataFrame:
        return residents_from_rows(self.table("resident_files"))

    @cached_property
    def facilities(self) -> DataFrame:
        return facility_count(self.table("lodgings"))

    @cached_property
    def located_stations(self) -> DataFrame:
        return locate_places(self.silver, self.stations)

    @cached_property
    def features(self) -> DataFrame:
        """The stored 46-column feature table."""
        sides = (self.guests, self.residents, self.facilities, self.milestones, self.stations)
        return self.stored(lambda: [build_feature_table(self.silver, *sides)], "features")[0]
