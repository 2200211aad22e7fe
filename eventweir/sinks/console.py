"""Console sinks for inspecting a feed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def preview(df: DataFrame, label: str, limit: int = 20) -> None:
    """Print a label, the schema and the first ``limit`` rows."""
    print(f"{label}>")
    df.printSchema()
    df.show(limit, truncate=False)


def preview_stream(df: DataFrame, label: str, limit: int = 20) -> DataStreamWriter:
    """Return a writer that prints a label and the first ``limit`` rows of every micro-batch."""
    return df.writeStream.foreachBatch(
        lambda batch_df, batch_id: preview(
            batch_df, f"{label}, batch {batch_id}", limit
        )
    )
