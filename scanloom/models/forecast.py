"""Forecast the cost of processing pending pages and images with the call duration and risk models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from scanloom.models.calls import DurationModel, RiskModel
from scanloom.operators import ocr
from scanloom.operators.pages import RASTERIZE, SPLIT

# Maps each stage to the downstream stage that consumes its output.
NEXT_STAGES = {SPLIT: RASTERIZE, RASTERIZE: ocr.STAGE}


def forecast_backlog(
    backlog: DataFrame, duration_model: DurationModel, risk_model: RiskModel
) -> DataFrame:
    """Return the `waiting` count, `oldest` timestamp, `typical_ms` and `expected_failures` per next `stage` and source.

    `typical_ms` sums each call's typical duration, so it doesn't account for rare slow calls. The worker isn't known
    in advance and is ignored. Records from stages outside `NEXT_STAGES` have a null next stage and no forecast.
    """
    next_stage = coalesce(
        *(
            when(col("stage") == upstream, downstream)
            for upstream, downstream in NEXT_STAGES.items()
        )
    )
    calls = backlog.withColumns(
        {"stage": next_stage, "worker": lit(None).cast("string")}
    )
    has_next_stage = col("stage").isNotNull()
    return (
        risk_model.predict(duration_model.predict(calls))
        .groupBy("stage", "source")
        .agg(
            count("*").alias("waiting"),
            F.min("made_at").alias("oldest"),
            F.sum(when(has_next_stage, col("predicted_ms"))).alias("typical_ms"),
            F.sum(when(has_next_stage, col("risk"))).alias("expected_failures"),
        )
    )
