"""End-of-run summaries: what succeeded, what failed, and which keys, counted while the outcomes are written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "Module string, Operation string, Key string, Succeeded bigint, Failed bigint"


class FailedRecords(RuntimeError):
    """Some records of a run failed; the written summary lists their keys."""


def summarize_outcomes(
    outcomes: DataFrame, operations: Sequence[tuple[str, str]], path: str, fail_run: bool = False
) -> DataFrame:
    """Write every outcome and the run's summary below ``path``, and return the summary.

    ``outcomes`` has ``Module, Operation, Key, Failed``; ``operations`` lists
    the modules and operations that can occur.  The summary has a total row
    per module and operation that did occur (null ``Key``) and a row per failed
    record.  The totals are metrics observed during the write, so counting
    costs no second pass.  With ``fail_run`` any failed record makes the run
    fail, after everything is written.
    """
    spark = outcomes.sparkSession
    counted = Observation()
    metrics = []
    for i, (module, operation) in enumerate(operations):
        own = (F.col("Module") == module) & (F.col("Operation") == operation)
        metrics += [F.count_if(own & ~F.col("Failed")).alias(f"succeeded_{i}"), F.count_if(own & F.col("Failed")).alias(f"failed_{i}")]
    other = ~F.struct("Module", "Operation").isin([F.struct(F.lit(m).alias("Module"), F.lit(o).alias("Operation")) for m, o in operations])
    outcomes.observe(counted, *metrics, F.count_if(other).alias("unknown")).write.parquet(f"{path}/outcomes")
    found = counted.get
    if found["unknown"]:
        raise ValueError(f"{found['unknown']} records have an operation that is not listed")
    totals = [(*name, None, found[f"succeeded_{i}"], found[f"failed_{i}"]) for i, name in enumerate(operations)]
    failures = spark.read.schema(outcomes.schema).parquet(f"{path}/outcomes").filter("Failed")
    rows = spark.createDataFrame([t for t in totals if t[3] + t[4]], SUMMARY_SCHEMA).union(
        failures.select("Module", "Operation", "Key", F.lit(0).cast("bigint"), F.lit(1).cast("bigint"))
    )
    rows.write.parquet(f"{path}/summary")
    failed = sum(t[4] for t in totals)
    if fail_run and failed:
        raise FailedRecords(f"{failed} records failed: see {path}/summary")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{path}/summary")
