"""A Merkle manifest of a dataset: one root hash that commits to every row, and a short inclusion proof per row.

The rows of each source, ordered by id, are the leaves of that source's tree. The per-source roots, or *subroots*, are
in turn the leaves of a top-level tree (``crown``), ordered bytewise by source. Any single row can be verified against
the root, and a modified row changes only the subroot of its own source.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treering.llm.hash_trees import PROOF_SCHEMA, MerkleForest, TreeShape
from treering.operators.joins import join_aggregated
from treering.operators.ordering import with_row_number
from treering.workspace import materialize, read_file, scratch_scope, write_file

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HEADER_FILE = "manifest.json"

_FORESTS = ("sources", "crown")
_TABLES = ("leaves", "nodes")


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Compute a row's SHA-256, encoding null fields as ``-`` and all others as ``<byte length>:<text>``."""
    texts = [F.col(field).cast("string") for field in fields]
    length_prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.sha2(
        F.concat(*[F.coalesce(field, F.lit("-")) for field in length_prefixed]), 256
    )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Compute the SHA-256 of all sibling digests in a proof, level by level and from left to right."""
    return F.sha2(
        F.concat_ws(
            "", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
        ),
        256,
    )


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees over the given ``fields`` of a dataset. ``root`` is None for an empty dataset."""

    root: str | None
    fields: Sequence[str]
    sources: MerkleForest
    crown: MerkleForest

    def subroots(self) -> DataFrame:
        """Return the ``subroot`` of each ``source``."""
        return self.crown.leaves.selectExpr("source", "digest AS subroot")

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and inclusion ``proof``."""
        return self._proven(self.sources.leaves)

    def verify(self, copy_df: DataFrame) -> DataFrame:
        """Verify a copy of the dataset. Returns :meth:`proofs` plus a recomputed ``folded_root`` and ``verified`` flag.

        Each root is recomputed from the copy's row with the same id (null-safe). For duplicate ids, an unchanged row
        is preferred, then the one with the smallest digest. A row missing from the copy has a null ``folded_root`` and
        fails verification. Use :meth:`foreign_rows` to find rows added to the copy.
        """
        copy_leaves = self._leaves_of(copy_df)
        distinct_digests = copy_leaves.distinct().withColumn(
            "unchanged", F.col("digest")
        )
        fallback_digests = copy_leaves.groupBy("doc_id").agg(
            F.min("digest").alias("other")
        )
        leaves = join_aggregated(
            self.sources.leaves, distinct_digests, ["doc_id", "digest"], "left"
        )
        leaves = join_aggregated(leaves, fallback_digests, ["doc_id"], "left")
        return (
            self._proven(
                leaves.selectExpr(
                    *self.sources.leaves.columns,
                    "coalesce(unchanged, other) AS offered",
                )
            )
            .withColumn("folded_root", compute_root_from_proof("offered"))
            .withColumn("verified", F.expr("folded_root <=> root"))
            .drop("offered")
        )

    def foreign_rows(self, copy_df: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of each row that was added to or modified in a copy of the dataset."""
        known_leaves = self.sources.leaves.select("doc_id", "digest").distinct()
        return join_aggregated(
            self._leaves_of(copy_df), known_leaves, known_leaves.columns, "left_anti"
        ).toDF("doc_id", "leaf")

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. The header is written last and serves as the commit marker."""
        header = {
            "root": self.root,
            "fields": self.fields,
            "shape": asdict(self.crown.shape),
            "storeys": {},
        }
        for name in _FORESTS:
            forest = getattr(self, name)
            header["storeys"][name] = forest.storeys
            for table in _TABLES:
                getattr(forest, table).write.parquet(f"{folder}/{name}/{table}")
        write_file(
            self.crown.leaves.sparkSession,
            f"{folder}/{HEADER_FILE}",
            json.dumps(header).encode(),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest written by :meth:`save`."""
        header = json.loads(read_file(spark, f"{folder}/{HEADER_FILE}"))

        def load_forest(name: str) -> MerkleForest:
            tables = [
                spark.read.parquet(f"{folder}/{name}/{table}") for table in _TABLES
            ]
            return MerkleForest(
                *tables, header["storeys"][name], TreeShape(**header["shape"])
            )

        return cls(header["root"], header["fields"], *map(load_forest, _FORESTS))

    def _leaves_of(self, df: DataFrame) -> DataFrame:
        return materialize(
            df.select("doc_id", leaf_digest(self.fields).alias("digest"))
        )

    def _proven(self, leaves: DataFrame) -> DataFrame:
        root_df = self.crown.roots().withColumn("proof", F.array().cast(PROOF_SCHEMA))
        subroots = self.crown.prove(self.crown.leaves, root_df)
        subroot_proofs = subroots.selectExpr(
            "source AS tree", "height AS level", "digest AS root", "proof"
        )
        leaf_proofs = self.sources.prove(leaves, materialize(subroot_proofs)).drop(
            "index", "width"
        )
        renamed_df = leaf_proofs.withColumnsRenamed(
            {"tree": "source", "digest": "leaf", "root": "subroot"}
        )
        return renamed_df.withColumn("root", F.lit(self.root).cast("string"))


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Hash every row, regardless of text length, and build the Merkle trees. Only digests are shuffled.

    Null and empty fields hash differently. A null source gets its own tree and sorts first, as do null ids. Rows with
    equal ids are ordered by digest, and duplicate rows are separate leaves. The last node of a level is hashed even if
    it has no siblings, but a single-row source uses its leaf as the subroot, and a single subroot is the root. Columns
    other than ``fields`` are ignored, and empty input yields a manifest with no root or proofs.
    """
    hashed_df = docs.select(
        "doc_id", F.col("source").alias("tree"), leaf_digest(fields).alias("digest")
    )
    source_trees = MerkleForest.grow(
        _index_leaves(hashed_df, ["doc_id", "digest"]), shape
    )
    subroots = source_trees.roots().selectExpr(
        "tree AS source", "level AS height", "string(null) AS tree", "root AS digest"
    )
    top_tree = MerkleForest.grow(_index_leaves(subroots, ["source"]), shape)
    return Manifest(
        next((row.root for row in top_tree.roots().collect()), None),
        tuple(fields),
        source_trees,
        top_tree,
    )


def _index_leaves(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Index the rows of each ``tree``. Ties are broken arbitrarily, so duplicates need not share a partition."""
    with scratch_scope() as retained:
        materialized_df = materialize(
            df.withColumn("tie", F.monotonically_increasing_id())
        )
        ranked_df = with_row_number(materialized_df, ["tree"], [*order_by, "tie"])
        retained.append(
            materialize(
                ranked_df.selectExpr(
                    *df.columns, "position - 1 AS index", "group_size AS width"
                )
            )
        )
    return retained[0]
