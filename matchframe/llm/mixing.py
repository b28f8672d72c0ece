"""Mixes sources to target weights by temperature, as blocks that each hold the whole mixture."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.running import with_running_totals
from matchframe.llm.token_counts import token_counter
from matchframe.llm.vocabulary import pieces, tokenizer_file
from matchframe.sources.storage import materialize

#: Most often that any source may be repeated; beyond four passes repeated text teaches little.
MOST_REPEATS = 4.0
#: Tokens in a block of the mixture.
BLOCK_TOKENS = 2_000_000
#: Source of documents that name none.
NO_SOURCE = ""

#: Exponents compared in one pass over the sources, and passes: the bracket shrinks to a 16th each time.
_STEPS, _PASSES = 16, 5


def find_exponent(shares: DataFrame, most_repeats: float | None = None, entropy: float | None = None) -> float:
    """Exponent in [0, 1] for the token shares (column ``share``) that meets one of two targets.

    Weights are proportional to ``share ** exponent``: 1 keeps the sources'
    proportions, 0 makes all equal. Given ``most_repeats``, the smallest exponent
    is sought with which the smallest source is passed at most so often while the
    largest is passed once; given ``entropy`` (in nats), the largest with at least
    that entropy (0 if even equal weights have less). The bracket is narrowed by
    trying several exponents in each pass, so the sources never leave the cluster.
    """
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        tries = [low + (high - low) * k / _STEPS for k in range(_STEPS + 1)]
        if entropy is None:
            least, most = shares.agg(F.min("share"), F.max("share")).first()
            met = [(least / most) ** (a - 1) <= most_repeats for a in tries] if most else [True] * len(tries)
            at = met.index(True)
            low, high = tries[max(at - 1, 0)], tries[at]
        else:
            power = lambda a: F.exp(a * F.log("share"))
            sums = shares.agg(*(c for a in tries for c in (F.sum(power(a)), F.sum(power(a) * a * F.log("share"))))).first()
            met = [bool(z) and math.log(z) - s / z >= entropy for z, s in zip(sums[::2], sums[1::2], strict=True)]
            at = max((k for k, ok in enumerate(met) if ok), default=0)
            low, high = tries[at], tries[min(at + 1, _STEPS)]
    return high if entropy is None else low


def mix_sources(
    rows: DataFrame, tokens: str, identity: list[str], most_repeats: float | None = MOST_REPEATS, entropy: float | None = None,
    budget: int | None = None, block_tokens: int = BLOCK_TOKENS, seed: int = 0,
) -> DataFrame:
    """The mixture: a row for each time a row is used, with ``weight``, ``pass``, ``block`` and ``place``.

    ``weight`` is the source's target share of the budget in tokens. Without a
    ``budget`` it is the smallest with which every row is used at least once, so
    sources are only repeated, never cut. A source's rows stand in a random
    order, drawn from the ``identity`` columns, that is run through again and
    again until its part of the budget is used up; the run is cut evenly over the
    blocks, so each block has the target weights, and ``place`` orders its rows
    at random. Rows without a ``source`` form a source of their own; every row
    counts at least one token. Columns of the new names are replaced.
    """
    names = ("weight", "pass", "block", "place")
    kept = rows.drop(*names)
    keyed = kept.withColumns({
        "_source": F.coalesce("source", F.lit(NO_SOURCE)),
        "_tokens": F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(1)).cast("long"),
        "_order": F.xxhash64(F.lit(seed), *identity),
    })
    placed = with_running_totals(keyed, ["_order"], {"_before": "_tokens"}, ["_source"])
    totals = materialize(keyed.groupBy("_source").agg(F.sum("_tokens").alias("_all")))
    whole = totals.agg(F.sum("_all")).first()[0] or 1
    exponent = find_exponent(totals.select((F.col("_all") / whole).alias("share")), most_repeats, entropy)
    powers = totals.withColumn("_power", F.pow(F.col("_all") / whole, F.lit(exponent)))
    norm, once = powers.agg(F.coalesce(F.sum("_power"), F.lit(1.0)), F.coalesce(F.max(F.col("_all") / F.col("_power")), F.lit(0.0))).first()
    size = float(once * norm if budget is None else budget)
    weight = F.col("_power") / norm
    quota = weight * size if budget is not None else F.greatest(weight * size, F.col("_all"))
    quotas = powers.select("_source", "_all", weight.alias("weight"), quota.alias("_quota"))
    n_blocks = max(1, round(size / block_tokens))
    last_pass = F.floor((F.col("_quota") - F.col("_before") - 0.5) / F.col("_all")).cast("int")
    used = placed.join(quotas, "_source").where("_before < _quota - 0.5").withColumn("pass", F.explode(F.sequence(F.lit(0), last_pass)))
    at = (F.col("pass") * F.col("_all") + F.col("_before")) / F.col("_quota")
    return used.withColumns({
        "block": F.least(F.floor(at * n_blocks), F.lit(n_blocks - 1)).cast("long"),
        "place": F.xxhash64(F.lit(seed), "pass", "_order"),
    }).select(*kept.columns, *names)


def mix_documents(docs: DataFrame, most_repeats: float = MOST_REPEATS, count_tokens: Callable[[Column], Column] | None = None) -> DataFrame:
    """``docs`` with every document as often as the mixture uses it; the columns stay as they are.

    ``count_tokens`` gives the number of tokens of a text; without it, the public
    32k piece vocabulary counts. Only row numbers, sources and token counts go
    through the mixing; the texts join their row numbers at the end.
    """
    count_tokens = count_tokens or token_counter(pieces(tokenizer_file("piece_bpe_32k.model")))
    stored = materialize(docs.withColumns({"_row": F.monotonically_increasing_id(), "_tokens_of": count_tokens(F.col("text"))}))
    uses = mix_sources(stored.select("_row", "doc_id", "source", "_tokens_of"), "_tokens_of", ["doc_id", "_row"], most_repeats).select("_row")
    return stored.join(uses, "_row").select(*docs.columns)


def document_mixture(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Where every document stands in a mixture that repeats no source more than four times.

    Tokens are counted under the public 32k piece vocabulary.
    """
    count = token_counter(pieces(vocabulary_file or tokenizer_file("piece_bpe_32k.model")))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    light = materialize(docs.select("doc_id", "source", F.xxhash64("text").alias("print"), count(F.col("text")).alias("tokens")))
    return mix_sources(light, "tokens", ["doc_id", "print"]).drop("print")
