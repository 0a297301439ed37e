"""Audit replicas of a WARC archive using Merkle trees.

Leaves are record hashes. Higher levels aggregate them into progressively wider byte ranges per file, then into
progressively fewer hash buckets of files, and finally into one root per replica. Node keys depend only on offsets
and file names, so the trees stay aligned when records are lost. If the roots match, the audit stops. Otherwise it
traverses the trees top-down, comparing only the children of mismatched nodes at each level.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.warc import scan_warc
from tierforge.sources.frames import union_all
from tierforge.sources.scratch import stage

_NODE_KEY = ["file", "slot"]


class MerkleForest:
    """One Merkle tree per replica, built from ``scan_warc`` rows with an added ``replica`` column.

    ``levels`` is ordered from leaves to roots. Nodes are keyed by ``file`` (empty above the file level) and ``slot``.
    The lowest internal nodes cover ``range_bytes`` of a file; the others have about ``fan_out`` children.
    """

    def __init__(
        self,
        records: DataFrame,
        replicas: Sequence[str],
        range_bytes: int = 2**16,
        fan_out: int = 64,
    ):
        if fan_out < 2:
            raise ValueError("a node must have room for at least two children")
        self._replicas = list(replicas)
        self.levels = [stage(records.withColumnRenamed("offset", "slot"))]
        max_offset, file_count = (
            self.levels[0].agg(F.max("slot"), F.count_distinct("file")).first()
        )
        self._parents = list(
            _parent_rules(max_offset or 0, file_count, range_bytes, fan_out)
        )
        for parent_key in self._parents:
            self.levels.append(
                stage(_hash_children(self.levels[-1], parent_key, len(self.levels)))
            )

    def roots(self) -> dict[str, str | None]:
        """Return each replica's root hash in hex, or None if the replica has no records."""
        root_hashes = dict(
            self.levels[-1].select("replica", F.lower(F.hex("digest"))).collect()
        )
        return {replica: root_hashes.get(replica) for replica in self._replicas}

    def descend(self) -> Iterator[DataFrame]:
        """Yield the nodes to compare at each level, top-down, ending with the leaves."""
        if len(set(self.roots().values())) == 1:
            yield self.levels[0].filter(F.lit(False))
            return
        candidates = self.levels[-1]
        for level, (file, slot) in zip(
            reversed(self.levels[:-1]), reversed(self._parents)
        ):
            mismatched = self.mismatches(candidates).selectExpr(
                "file AS suspect_file", "slot AS suspect_slot"
            )
            candidates = level.join(
                mismatched,
                [file == F.col("suspect_file"), slot == F.col("suspect_slot")],
                "left_semi",
            )
            yield candidates

    def mismatches(self, nodes: DataFrame) -> DataFrame:
        """Return nodes that are missing or have a different hash in some replica, each with its list of ``copies``."""
        details = F.struct(*(name for name in nodes.columns if name not in _NODE_KEY))
        grouped = nodes.groupBy(_NODE_KEY).agg(F.collect_list(details).alias("copies"))
        return grouped.filter(
            (F.size("copies") < len(self._replicas))
            | (F.size(F.array_distinct("copies.digest")) > 1)
        )


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = 2**16,
    fan_out: int = 64,
) -> DataFrame:
    """Find records that differ between two or more replicas, given as a mapping of name to directory.

    Returns ``replica``, ``file``, ``offset``, ``length``, ``uri``, ``problem`` and ``repair_from``. At each offset, the
    intact version held by the most replicas is trusted. Ties go to the replica listed first, and the absence of
    a record wins only with strictly more votes. ``problem`` is one of:

    - ``damaged``: the bytes are not a valid record.
    - ``altered``: the record is valid but differs from the trusted version.
    - ``missing``: no record starts here because the file is absent or truncated, or earlier corruption spans the offset.
    - ``extra``: the record is valid, but most replicas have none at this offset.

    Identical or empty replicas produce no rows. Inserted or deleted bytes shift all later offsets, so the rest of
    the file is reported. Corruption shared by all replicas is reported by ``scan_warc``, not here.
    """
    if len(replicas) < 2:
        raise ValueError("an audit needs at least two replicas")
    scans = (
        scan_warc(spark, folder).withColumn("replica", F.lit(name))
        for name, folder in replicas.items()
    )
    forest = MerkleForest(union_all(scans), list(replicas), range_bytes, fan_out)
    *_, leaves = forest.descend()
    return _find_faulty_replicas(forest.mismatches(leaves), list(replicas))


def _parent_rules(
    max_offset: int, file_count: int, range_bytes: int, fan_out: int
) -> Iterator[tuple[Column, Column]]:
    """Yield the (file, slot) expressions for a node's parent key at each level below the roots."""
    file = F.col("file")
    parent_slot = F.floor(F.col("slot") / fan_out)
    yield file, F.floor(F.col("slot") / range_bytes)
    while range_bytes <= max_offset:
        yield file, parent_slot
        range_bytes *= fan_out
    bucket_count = 1
    while bucket_count * fan_out < file_count:
        bucket_count *= fan_out
    yield F.lit(""), F.pmod(F.xxhash64(file), F.lit(bucket_count))
    while bucket_count > 1:
        yield file, parent_slot
        bucket_count //= fan_out


def _hash_children(
    children: DataFrame, parent_key: tuple[Column, Column], height: int
) -> DataFrame:
    """Hash each node's sorted children, including their keys and the height so that nodes are not interchangeable."""
    keyed_children = children.select(
        "replica",
        parent_key[0].alias("file"),
        parent_key[1].alias("slot"),
        F.struct(*_NODE_KEY, "digest").alias("child"),
    )
    sorted_children = F.sort_array(F.collect_list("child"))
    payload = F.to_json(
        F.struct(F.lit(height).alias("height"), sorted_children.alias("children"))
    )
    return keyed_children.groupBy("replica", *_NODE_KEY).agg(
        F.unhex(F.sha2(payload, 256)).alias("digest")
    )


def _find_faulty_replicas(conflicts: DataFrame, replicas: list[str]) -> DataFrame:
    copies = F.col("copies")
    replica_names = F.lit(replicas)

    def rank_copy(copy: Column) -> Column:
        votes = F.size(
            F.filter(copies, lambda other: other["digest"] == copy["digest"])
        )
        priority = -F.array_position(replica_names, copy["replica"])
        return F.struct(
            votes.alias("votes"), priority.alias("seniority"), copy.alias("copy")
        )

    best = F.array_max(
        F.transform(F.filter(copies, lambda copy: copy["intact"]), rank_copy)
    )
    conflicts = conflicts.withColumn(
        "trusted", F.when(best["votes"] >= len(replicas) - F.size(copies), best["copy"])
    )
    conflicts = conflicts.withColumn("replica", F.explode(replica_names))
    conflicts = conflicts.withColumn(
        "own",
        F.get(F.filter(copies, lambda copy: copy["replica"] == F.col("replica")), 0),
    )
    actual, trusted = F.col("own"), F.col("trusted")
    problem = (
        F.when(actual.isNull(), "missing")
        .when(~actual["intact"], "damaged")
        .when(trusted.isNull(), "extra")
    )
    return conflicts.filter(~actual["digest"].eqNullSafe(trusted["digest"])).select(
        "replica",
        "file",
        F.col("slot").alias("offset"),
        F.coalesce(trusted["length"], actual["length"]).alias("length"),
        F.coalesce(trusted["uri"], actual["uri"]).alias("uri"),
        problem.otherwise("altered").alias("problem"),
        trusted["replica"].alias("repair_from"),
    )
