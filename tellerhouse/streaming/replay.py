"""Replay stored tables through a streaming job to bootstrap its state from historical data or to test it."""

from itertools import cycle
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.skew import build_range_partitioner
from tellerhouse.streaming.jobs import StreamJob, file_stream


class ReplaySource(NamedTuple):
    """A table to replay ordered by one column, nulls last. Rows with the same value arrive in the same batch."""

    rows: DataFrame
    order_by: str


def replay(
    job: StreamJob, *sources: ReplaySource, num_batches: int = 3, in_step: bool = False
) -> DataFrame:
    """Write all rows unchanged to a new job's input directories in roughly equal batches and return its result.

    The job stops after each batch and resumes from its checkpoint for the next. Afterwards it can continue with any
    new files in ``<root>/inbox/<source index>``. With ``in_step``, all sources are split at the first source's range
    boundaries, so their ``order_by`` columns must have the same name.
    """
    input_dirs = [f"{job.root}/inbox/{index}" for index in range(len(sources))]
    boundary_sources = sources[:1] if in_step else sources
    partitioners = [
        build_range_partitioner(df.dropna(subset=order_by), [order_by], num_batches)
        for df, order_by in boundary_sources
    ]
    for batch_index in range(num_batches):
        streams = []
        for (df, order_by), input_dir, partitioner in zip(
            sources, input_dirs, cycle(partitioners)
        ):
            in_batch = F.when(
                F.isnull(order_by), batch_index == num_batches - 1
            ).otherwise(partitioner.holds(batch_index))
            df.filter(in_batch).write.parquet(input_dir, mode="append")
            streams.append(file_stream(job.spark, input_dir, df.schema))
        job.run_available(*streams)
    return job.result()
