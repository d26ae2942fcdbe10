"""Parses formatted chats and computes digests for validating them against their source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from playweave.llm.chat import extract_masked_texts, parse_turns
from playweave.operators.ranking import collect_in_rank_order
from playweave.sources.scratch import materialize

COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


def compute_conversation_digests(parts: DataFrame) -> DataFrame:
    """Return each conversation's counts and the digests of its turns and its loss-masked text.

    ``parts`` must hold one formatted path per conversation. Spark's SHA-256 needs the whole string
    at once, so for a multi-part conversation the two strings are aggregated in separate groups.
    """
    is_single_part = col("parts") == 1
    digest_exprs = {
        name: when(is_single_part, sha2(name, 256)).otherwise(col(name))
        for name in DIGEST_COLUMNS
    }
    parsed = materialize(_parse_parts(parts).withColumns(digest_exprs))
    unpivoted = parsed.filter(~is_single_part).unpivot(
        ["conv_id", "part", *COUNT_COLUMNS], DIGEST_COLUMNS, "kind", "text"
    )
    hashed = unpivoted.groupBy("conv_id", "kind").agg(
        sha2(array_join(collect_in_rank_order("text", rank="part"), ""), 256).alias(
            "digest"
        ),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    )
    multi_part_digests = hashed.groupBy("conv_id", *COUNT_COLUMNS).agg(
        *(
            F.max(when(col("kind") == name, col("digest"))).alias(name)
            for name in DIGEST_COLUMNS
        )
    )
    return (
        parsed.filter(is_single_part)
        .drop("part", "parts")
        .unionByName(multi_part_digests)
    )


def _parse_parts(parts: DataFrame) -> DataFrame:
    """Return each part's counts and its segment of the two strings to be hashed."""
    formatted = col("formatted")
    parsed = parts.withColumns(
        {
            "turns": parse_turns(formatted),
            "trained": array_join(
                extract_masked_texts(formatted, col("loss_mask")), ""
            ),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed.select(
        "conv_id",
        "part",
        "parts",
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        col("trained").alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
    )
