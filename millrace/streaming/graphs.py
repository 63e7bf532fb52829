"""Incremental graph analysis over a stream of edges (bridges)."""

from pyspark.sql import DataFrame

from millrace.operators.graphs.multigraph import (
    node_degrees,
    raised_degrees,
    revised_verdicts,
)
from millrace.scratch import materialize
from millrace.sources.stored_table import ChangeId, StoredTable
from millrace.streaming.runner import StreamJob


def euler_verdicts(bridges: DataFrame, location: str) -> StreamJob:
    """Maintain node degrees in ``degrees`` and each map's degree parity verdict in ``verdicts``.

    Verdicts are updated from degree changes alone, so a batch never needs to read a full map.
    """
    spark = bridges.sparkSession
    degrees = StoredTable(
        spark,
        f"{location}/degrees",
        "map_id bigint, landmass string, degree bigint, previous_degree bigint",
        ["map_id", "landmass"],
    )
    verdicts = StoredTable(
        spark,
        f"{location}/verdicts",
        "map_id bigint, bridge_count bigint, odd_count bigint, max_degree bigint, verdict string",
        ["map_id"],
    )

    def process_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        delta_df = materialize(node_degrees(batch_df))
        updated_df = degrees.upsert(
            raised_degrees(degrees.read_for(delta_df), delta_df), change_id
        )
        verdicts.upsert(
            revised_verdicts(verdicts.read_for(updated_df), updated_df), change_id
        )

    return StreamJob(bridges, process_batch, verdicts, location)
