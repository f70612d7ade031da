"""Connected regions of grid cells by iterative minimum-label propagation.

Every cell starts labelled with itself.  Each round a cell takes the smallest
label among itself and its neighbours, then jumps to its label's own label,
which shortens long chains.  Labels only ever move within a region, so at
the fixed point every cell of a region carries the region's smallest cell.
Each round is a join and an aggregation over the cell table; its result
is written as a reliable checkpoint, which cuts lineage (a lost executor
recomputes one round at most) and keeps the plan from growing: the jump
joins the round's labels with themselves, so chaining rounds without a
checkpoint would double the plan each time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import fits_broadcast
from blotter.sources.workspace import shared_root

MAX_ROUNDS = 10_000

# Up to this many cells, label tables are broadcast into the propagation joins.
BROADCAST_CELLS = 1_000_000

log = logging.getLogger(__name__)


def neighbour_edges(cells: DataFrame, lat: str = "cell_lat", lon: str = "cell_lon") -> DataFrame:
    """Pairs (cell, neighbour) of cells touching by side or corner, self pairs included."""
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    probes = (
        cells.select(lat, lon, F.explode(offsets).alias("_di"))
        .select(lat, lon, "_di", F.explode(offsets).alias("_dj"))
        .select(
            F.struct(lat, lon).alias("cell"),
            (F.col(lat) + F.col("_di")).alias("_n_lat"),
            (F.col(lon) + F.col("_dj")).alias("_n_lon"),
        )
    )
    targets = cells.select(F.col(lat).alias("_n_lat"), F.col(lon).alias("_n_lon"))
    return probes.join(targets, ["_n_lat", "_n_lon"]).select(
        "cell", F.struct(F.col("_n_lat").alias(lat), F.col("_n_lon").alias(lon)).alias("neighbour")
    )


def _propagate(edges: DataFrame, labels: DataFrame, small: bool) -> DataFrame:
    """One step: take the smallest neighbouring label, then jump to that label's label.

    With ``small`` (a checked bound on the number of cells) the label table
    is broadcast into both joins, leaving one shuffle per step.
    """
    side = F.broadcast if small else (lambda df: df)
    spread = (
        edges.join(side(labels.withColumnRenamed("cell", "neighbour")), "neighbour")
        .groupBy("cell")
        .agg(F.min("region").alias("region"))
    )
    target = spread.select(F.col("cell").alias("_via"), F.col("region").alias("_to"))
    return spread.join(side(target), F.col("region") == F.col("_via")).select(
        "cell", F.col("_to").alias("region")
    )


def label_regions(cells: DataFrame, lat: str = "cell_lat", lon: str = "cell_lon") -> DataFrame:
    """Each cell with ``region``, the smallest cell (by lat, then lon) of its region.

    Rounds repeat until one changes no label.
    """
    shared_root(cells.sparkSession)
    small = fits_broadcast(cells, BROADCAST_CELLS)
    edges = neighbour_edges(cells, lat, lon).checkpoint()
    labels = cells.select(F.struct(lat, lon).alias("cell")).withColumn("region", F.col("cell"))
    labels = labels.checkpoint()
    for round_no in range(1, MAX_ROUNDS + 1):
        new = _propagate(edges, labels, small).checkpoint()
        changed = new.join(labels, ["cell", "region"], "left_anti").limit(1).count()
        labels = new
        log.info("region labelling round %d: labels %s", round_no, "changed" if changed else "stable")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"regions still changed after {MAX_ROUNDS} rounds")
    return labels.select(
        F.col("cell")[lat].alias(lat),
        F.col("cell")[lon].alias(lon),
        F.col("region")[lat].alias(f"region_{lat.split('_')[-1]}"),
        F.col("region")[lon].alias(f"region_{lon.split('_')[-1]}"),
    )
