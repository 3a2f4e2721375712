"""Incremental reports in which a new event can replace an order line's previous contribution.

A watermark would drop late events, and streaming aggregations don't support retractions. Each
report therefore keeps two tables: a ledger of effective events, and additive totals. Each batch looks
up only its own lines in the ledger, subtracts their previous contributions and adds the updated ones.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockline.functions import risk
from dockline.functions.arithmetic import percent, ratio, total_or_zero
from dockline.functions.dates import parse_timestamp, utc_day
from dockline.functions.delivery import DELAY_DAYS, IS_LATE
from dockline.functions.expressions import named_columns, evaluate_once
from dockline.operators import score_log
from dockline.operators.evaluation import confusion_counts
from dockline.operators.joins import semi_join_batch, union_all
from dockline.operators.ordering import first_per_key, last_per_key
from dockline.session import materialize
from dockline.sources.releases import Draft
from dockline.sources.tables import stream_table
from dockline.streaming.batches import publish_batches

LEDGER = "ledger"
TOTALS = "totals"
REPORT = "report"


class RunningReport(ABC):
    """Base class for reports that aggregate events keyed by ``order_item_id``, grouped by the ``groups`` columns."""

    inputs: ClassVar[tuple[str, ...]]
    groups: ClassVar[tuple[str, ...]]

    @abstractmethod
    def events(self, *streams: DataFrame) -> DataFrame:
        """Select the input rows and columns that this report needs."""

    @abstractmethod
    def settle(self, events_df: DataFrame) -> DataFrame:
        """Deduplicate events, dropping any that are superseded."""

    @abstractmethod
    def tally(self, deduped_df: DataFrame) -> DataFrame:
        """Aggregate events into ``lines`` and other additive totals per group."""

    @abstractmethod
    def present(self, totals_df: DataFrame) -> DataFrame:
        """Build the final report from the totals."""

    def start(
        self, *streams: DataFrame, output_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Publish the ``report`` table in ``output_dir`` after each micro-batch. Pass one stream per input table."""
        # Compaction drops superseded events, and sorting by ID lets later batches skip most of the ledger.
        compaction_transforms = {
            LEDGER: lambda ledger_df: self.settle(ledger_df).orderBy("order_item_id")
        }
        return publish_batches(
            self.events(*streams),
            output_dir,
            self.apply,
            every,
            tidy=compaction_transforms,
        )

    def follow(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Read the input tables in ``data_dir`` as streams and start the report."""
        streams = (stream_table(spark, data_dir, table) for table in self.inputs)
        return self.start(*streams, output_dir=output_dir, every=every)

    def apply(self, events_df: DataFrame, draft: Draft) -> None:
        """Update the ledger, totals and report tables with one batch of events."""
        ledger_df = draft.read(LEDGER) if LEDGER in draft else None
        incoming_df = draft.append(
            LEDGER, self.settle(events_df).orderBy("order_item_id")
        )
        if ledger_df is None:
            totals_df = self.tally(incoming_df)
        else:
            previous_df = materialize(
                self.settle(semi_join_batch(ledger_df, incoming_df, "order_item_id"))
            )
            contributions_df = self.tally(
                self.settle(previous_df.unionByName(incoming_df))
            )
            totals_df = self._net(
                [
                    (1, draft.read(TOTALS)),
                    (-1, self.tally(previous_df)),
                    (1, contributions_df),
                ]
            )
        draft.write(TOTALS, totals_df)
        draft.write(REPORT, self.present(draft.read(TOTALS)))

    def _net(self, signed_totals: list[tuple[int, DataFrame]]) -> DataFrame:
        signed_df = union_all(
            df.select("*", *named_columns(sign=str(sign))) for sign, df in signed_totals
        )
        sum_exprs = {
            name: f"CAST(sum(sign * {name}) AS {dtype})"
            for name, dtype in signed_df.drop(*self.groups, "sign").dtypes
        }
        return (
            signed_df.groupBy(*self.groups)
            .agg(*named_columns(**sum_exprs))
            .filter("lines > 0")
        )


class ModeScorecard(RunningReport):
    """Shipping mode scorecard based on the latest version of each line in the order feed."""

    inputs = ("order_feed",)
    groups = ("shipping_mode_name",)

    def events(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.filter("order_item_id IS NOT NULL").select(
            "order_item_id",
            "feed_pos",
            "shipping_mode_name",
            "delivery_status",
            *named_columns(delay=DELAY_DAYS, profit="order_profit_per_order"),
        )

    def settle(self, events_df: DataFrame) -> DataFrame:
        return last_per_key(events_df, ["order_item_id"], "feed_pos")

    def tally(self, deduped_df: DataFrame) -> DataFrame:
        return (
            deduped_df.filter("shipping_mode_name IS NOT NULL")
            .groupBy(*self.groups)
            .agg(
                *named_columns(
                    lines="count(*)",
                    open_lines="count_if(delivery_status IS NULL)",
                    on_time_lines="count_if(delay <= 0)",
                    late_lines=f"count_if({IS_LATE})",
                    lines_with_delay="count(delay)",
                    delay="coalesce(sum(delay), 0)",
                    lines_with_profit="count(profit)",
                    profit=total_or_zero("profit"),
                )
            )
        )

    def present(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.select(
            *self.groups,
            *named_columns(
                volume="lines",
                open_lines="open_lines",
                on_time_pct=percent("on_time_lines", "lines"),
                late_pct=percent("late_lines", "lines"),
                avg_delay_days=ratio("delay", "lines_with_delay"),
                total_profit="if(lines_with_profit > 0, profit, NULL)",
            ),
        )


@dataclass(frozen=True)
class DailyMarketLateness(RunningReport):
    """Shipment totals per shipping day and market, using each line's first event with a shipping date."""

    slow_after_days: int = 7

    inputs = ("order_feed",)
    groups = ("shipping_day", "market")

    def events(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.select(
            "order_item_id",
            "feed_pos",
            "market",
            "sales",
            *named_columns(
                shipping_day=evaluate_once(f"date({parse_timestamp('shipping_date')})"),
                received_day=utc_day("received_at"),
                is_late=IS_LATE,
            ),
        ).filter("order_item_id IS NOT NULL AND shipping_day IS NOT NULL")

    def settle(self, events_df: DataFrame) -> DataFrame:
        return first_per_key(events_df, ["order_item_id"], "feed_pos")

    def tally(self, deduped_df: DataFrame) -> DataFrame:
        return deduped_df.groupBy(*self.groups).agg(
            *named_columns(
                lines="count(*)",
                late_lines="count_if(is_late)",
                total_sales=total_or_zero("sales"),
                slow_reports=f"count_if(datediff(received_day, shipping_day) > {self.slow_after_days})",
            )
        )

    def present(self, totals_df: DataFrame) -> DataFrame:
        return totals_df


@dataclass(frozen=True)
class ScoreOutcomes(RunningReport):
    """Confusion counts and error cost per model and month. Scores and outcomes may arrive in any order."""

    cutoff: Decimal = risk.RECOMMENDED_CUTOFF
    costs: risk.ErrorCosts = risk.DEFAULT_COSTS

    inputs = ("score_log", "fact_orders")
    groups = ("model_name", "period")

    def events(self, score_log_df: DataFrame, fact_df: DataFrame) -> DataFrame:
        return union_all(
            [
                score_log_df,
                score_log.get_delivery_outcomes(fact_df).select(
                    "order_item_id", "is_late"
                ),
            ]
        )

    def settle(self, events_df: DataFrame) -> DataFrame:
        return union_all(
            [score_log.current_scores(events_df), self._outcomes(events_df).distinct()]
        )

    def tally(self, deduped_df: DataFrame) -> DataFrame:
        scored_df = score_log.with_outcomes(
            deduped_df.filter("is_late IS NULL").drop("is_late"),
            self._outcomes(deduped_df),
        )
        return scored_df.groupBy(*self.groups).agg(
            *named_columns(
                lines="count(*)", **confusion_counts(risk.meets_cutoff(self.cutoff))
            )
        )

    def present(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.select(
            *self.groups,
            "tp",
            "fp",
            "fn",
            "tn",
            *named_columns(total_cost=self.costs.total()),
        )

    @staticmethod
    def _outcomes(events_df: DataFrame) -> DataFrame:
        return events_df.filter("is_late IS NOT NULL").select(
            "order_item_id", "is_late"
        )
