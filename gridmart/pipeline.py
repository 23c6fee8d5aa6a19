"""The transform graph over one warehouse folder, built lazily and shared.

``Pipeline`` holds one DataFrame per step. A step is built once per pipeline, so every
consumer of (say) the operator mart refers to the same logical subtree and Spark reuses
the shuffle that computes it within a query, instead of recomputing it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridmart import config
from gridmart.operators import attribution, latest, staging
from gridmart.plans import marts
from gridmart.session import checkpoint_root
from gridmart.sources import tables


class Pipeline:
    """Raw tables of ``root`` and every derived step, as lazy DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        provider: str = config.LIVE_PROVIDER,
        load_factor_limit: float = config.LOAD_FACTOR_LIMIT,
        share_work: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.provider = provider
        self.load_factor_limit = load_factor_limit
        self.share_work = share_work

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.root, name)

    # Raw inputs.
    @cached_property
    def raw_readings(self) -> DataFrame:
        return self.table("gen_readings")

    @cached_property
    def raw_units(self) -> DataFrame:
        return self.table("unit_register")

    @cached_property
    def raw_prices(self) -> DataFrame:
        return self.table("market_prices")

    @cached_property
    def responses(self) -> DataFrame:
        return self.table("api_responses")

    @cached_property
    def daily_history(self) -> DataFrame:
        return self.table("daily_history")

    @cached_property
    def fuel_mix_history(self) -> DataFrame:
        return self.table("fuel_mix_history")

    # Staging and resolution.
    @cached_property
    def staged_readings(self) -> DataFrame:
        return staging.stage_readings(self.raw_readings)

    @cached_property
    def staged_units(self) -> DataFrame:
        return staging.stage_units(self.raw_units)

    @cached_property
    def prices(self) -> DataFrame:
        return staging.stage_prices(self.raw_prices, self.provider)

    @cached_property
    def latest_readings(self) -> DataFrame:
        return latest.latest_readings(self.staged_readings)

    @cached_property
    def latest_units(self) -> DataFrame:
        return latest.latest_units(self.staged_units)

    @cached_property
    def attributed(self) -> DataFrame:
        return attribution.attribute_readings(self.latest_readings, self.latest_units)

    @cached_property
    def generating(self) -> DataFrame:
        """Attributed readings that delivered energy, with all their columns."""
        return self._kept(attribution.generating_readings(self.attributed))

    @cached_property
    def delivered(self) -> DataFrame:
        """``generating`` with only the columns that marts read: the input of every mart."""
        readings = latest.latest_quantities(self.staged_readings)
        attributed = attribution.attribute_readings(readings, self.latest_units)
        return self._kept(attribution.generating_readings(attributed))

    def _kept(self, rows: DataFrame) -> DataFrame:
        """With ``share_work``, ``rows`` checkpointed below the shared checkpoint folder.

        Jobs that combine several marts use it: each is computed once however often it is read, and
        a lost executor reads it again instead of recomputing it. Spark removes it after use.
        """
        if not self.share_work:
            return rows
        checkpoint_root(self.spark)
        return rows.checkpoint()

    # Marts.
    @cached_property
    def operator_period(self) -> DataFrame:
        return self._kept(marts.operator_period(self.delivered, load_factor_limit=self.load_factor_limit))

    @cached_property
    def fuel_mix(self) -> DataFrame:
        return self._kept(marts.fuel_mix(self.delivered))

    @cached_property
    def national_period(self) -> DataFrame:
        return self._kept(marts.national_period(self.operator_period))

    @cached_property
    def operator_revenue(self) -> DataFrame:
        return self._kept(marts.operator_revenue(self.operator_period, self.prices))

    @cached_property
    def operator_daily(self) -> DataFrame:
        return self._kept(marts.operator_daily(self.operator_period, self.fuel_mix, self.operator_revenue))

    @cached_property
    def market_share(self) -> DataFrame:
        return marts.market_share(self.operator_period)

    def marts(self) -> dict[str, DataFrame]:
        """The five marts under their stored table names."""
        return {
            "mart_operator_period": self.operator_period,
            "mart_fuel_mix": self.fuel_mix,
            "mart_national_period": self.national_period,
            "mart_operator_revenue": self.operator_revenue,
            "mart_operator_daily": self.operator_daily,
        }
