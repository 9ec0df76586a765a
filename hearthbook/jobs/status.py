"""Per-household job status. Failures are isolated: one household's invalid files never affect another's run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, nullif, when

from hearthbook.jobs.outputs import JOB_STATUS
from hearthbook.sources.inbox import OK
from hearthbook.toolkit.frames import union_by_name

DONE = "done"
MISSING_INPUT = "missing_input"
INVALID_INPUT = "invalid_input"


def get_household_status(
    files: DataFrame,
    validated_files: DataFrame,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Determine whether a job can run for each household in `files`, based on its latest `validated_files`.

    Missing input takes precedence over invalid input. `failed_kind` is the first file kind that failed, and
    `reason` is its error.
    """
    kinds = [*required, *optional]
    households = (
        union_by_name(
            files.select("household_id"),
            validated_files.select("household_id", "kind", "status"),
        )
        .groupBy("household_id")
        .agg(
            *[
                F.max(when(col("kind") == kind, col("status"))).alias(kind)
                for kind in kinds
            ]
        )
    )
    missing_kind = coalesce(*[when(isnull(kind), kind) for kind in required])
    invalid_kind = coalesce(*[when(col(kind) != OK, kind) for kind in kinds])
    first_error = coalesce(*[nullif(kind, lit(OK)) for kind in kinds])
    status = (
        when(missing_kind.isNotNull(), MISSING_INPUT)
        .when(invalid_kind.isNotNull(), INVALID_INPUT)
        .otherwise(DONE)
    )
    return households.select(
        "household_id",
        status.alias("status"),
        coalesce(missing_kind, invalid_kind).alias("failed_kind"),
        when(missing_kind.isNotNull(), "no_file")
        .otherwise(first_error)
        .alias("reason"),
    )


def write_status(
    root: str, job: str, status: DataFrame, output: DataFrame, run_id: str | None
) -> None:
    """Write each household's status and `output` row count. Call this as the last step of a job."""
    row_counts = output.groupBy("household_id").agg(count("*").alias("output_rows"))
    outcomes = status.join(row_counts, "household_id", "left").fillna(
        {"output_rows": 0}
    )
    JOB_STATUS[job].merge(
        root, outcomes.withColumns({"job": lit(job), "run_id": lit(run_id)})
    )
