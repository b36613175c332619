"""Detect duplicate parties whose normalized names are within an edit distance of one."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    length,
    regexp_replace,
    translate,
    when,
)

from tallyworks.operators.components import connected_components
from tallyworks.operators.keyed import join_summary

_BLOCK_CHARS = 100


def normalize_name() -> Column:
    """Lowercase ``name`` and strip non-alphanumerics, leaving non-ASCII characters unchanged."""
    lowered = translate("name", ascii_uppercase, ascii_lowercase)
    return regexp_replace(lowered, r"[\p{ASCII}&&[^a-z0-9]]", "")


def cluster_duplicate_parties(parties: DataFrame, min_length: int = 8) -> DataFrame:
    """Find connected components of parties whose normalized names are equal or one edit apart.

    Names shorter than ``min_length`` must match exactly, since one edit can give a different name.
    """
    normalized = parties.select("id", normalize_name().alias("plain")).filter(
        "plain != ''"
    )
    names = normalized.groupBy("plain").agg(F.min("id").alias("first_id"))
    exact_edges = join_summary(normalized, names, ["plain"]).selectExpr(
        "id AS a", "first_id AS b"
    )
    fuzzy_edges = _find_single_edit_edges(names.filter(length("plain") >= min_length))
    edges = exact_edges.union(fuzzy_edges).filter("a != b")
    return connected_components(edges).withColumnRenamed("node", "party_id")


def _find_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges connecting all distinct names one edit apart, without pairwise comparison.

    Each name expands to itself (``cut`` 0) and its single-character deletion variants. Two names
    differ by a substitution if deleting the same position gives the same variant, and by an
    insertion if one is a deletion variant of the other. Names are distinct, so each variant's
    partition holds at most one name per deleted position and character.
    """
    variant_window = Window.partitionBy("rest").orderBy("cut")
    deletion_match = F.min(when(col("cut") == 0, col("first_id"))).over(variant_window)
    substitution_match = F.min("first_id").over(variant_window.rangeBetween(0, 0))
    matches = _hash_deletion_variants(names).select(
        "first_id", array(deletion_match, substitution_match).alias("others")
    )
    return matches.select(col("first_id").alias("a"), explode("others").alias("b"))


def _hash_deletion_variants(names: DataFrame) -> DataFrame:
    """Hash each name's deletion variants, one per ``cut`` position.

    Long names are processed in blocks, and the text outside each block is reduced to a digest.
    This avoids copying the full name once per character.
    """

    def hash_context(width: int) -> str:
        return f"sha2(start || ' ' || overlay(plain, '', start + 1, {width}), 256)"

    blocks = names.selectExpr(
        "*", f"explode(sequence(0, length(plain), {_BLOCK_CHARS})) AS start"
    )
    variant = f"IF(cut = 0, uncut || left(block, {_BLOCK_CHARS}), once_cut || overlay(block, '', cut, 1))"
    return (
        blocks.selectExpr(
            "first_id",
            f"substr(plain, start + 1, {_BLOCK_CHARS + 1}) AS block",
            f"{hash_context(_BLOCK_CHARS)} AS uncut",
            f"{hash_context(_BLOCK_CHARS + 1)} AS once_cut",
        )
        .selectExpr(
            "*", f"explode(sequence(0, least({_BLOCK_CHARS}, length(block)))) AS cut"
        )
        .selectExpr("first_id", "cut", f"unhex(sha2({variant}, 256)) AS rest")
    )
