"""Block-level mixing of data sources to target weights, using only DataFrame operations.

1. Concatenate each source's documents in pseudorandom order and pack them into blocks with a fixed word count.
2. Sample a source for each slot of every output shard.
3. Number each source's draws across shards and map them to block indexes with a pseudorandom permutation that
   changes every epoch, so no block repeats until all others have been used.
4. Join slots to blocks on source and block index.

The plan holds only sizes and positions. ``mixed_blocks`` and ``mixed_documents`` join in the text afterwards.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    map_from_arrays,
    md5,
    struct,
    try_element_at,
    unhex,
    xxhash64,
)

from cohortfuse.functions.sql import literal, evaluate_once
from cohortfuse.llm.tasks import column
from cohortfuse.operators.skew import (
    broadcast_or_salted_join,
    with_row_number,
    with_running_total,
)
from cohortfuse.runtime import checkpoint

BLOCK_WORDS = 1024
SHARD_BLOCKS = 1024
_WHITE_SPACE = r"\x20\x09-\x0D"
_WORD = f"[^{_WHITE_SPACE}]+"
_SHUFFLE_PASSES = 32
_DRAWS_PER_ROW = 4096


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a data mix.

    - ``sources``: each ``source`` with its ``weight``, and its ``source_size`` and ``target`` in words.
    - ``shard_counts``: the number of ``blocks`` sampled per ``shard`` and ``source``.
    - ``spans``: the word spans in each ``shard`` and ``slot``, with their length (``n_words``), offset in the block
      (``place``), document, ``epoch`` and offset in the document (``first_word``).
    - ``documents``: each document's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` words.
    """

    sources: DataFrame
    shard_counts: DataFrame
    spans: DataFrame
    documents: DataFrame
    _rows: DataFrame
    _text: str


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 3,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the total word count, sampling each source in proportion to its weight.

    ``weights`` is either a mapping, where missing sources get weight 0, or a sequence cycled over the sources in code
    point order, nulls last. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources by weight. Each source contributes exactly its target, rounded to whole words.
    Only the last block of an epoch and the last block sampled from a source can be partial.

    Words are delimited by ASCII whitespace. Null or empty text has size 0 and is never sampled. Null is a valid
    source and a valid ID. Rows are deduplicated on ID, source and text. The plan is deterministic for the same rows
    and settings, regardless of row order or cluster configuration.
    """
    # Encode the source as a non-null join key that preserves its sort order, with nulls last.
    source_key = coalesce(concat(lit("0"), column(source_col).cast("string")), lit("1"))
    hash_input = concat_ws(
        " ",
        lit(seed),
        xxhash64(column(text_col)),
        column(id_col).cast("string"),
        F.hex(source_key),
    )
    keyed_docs = documents.select(
        unhex(md5(hash_input)).alias("key"),
        column(id_col).alias("doc_id"),
        source_key.alias("origin"),
        column(text_col).alias("text"),
        struct("*").alias("row"),
    )
    size_expr = f"bigint(coalesce(regexp_count(text, {literal(_WORD)}), 0)) AS size"
    doc_sizes = checkpoint(
        keyed_docs.selectExpr("key", "doc_id", "origin", size_expr).distinct()
    )
    source_sizes = checkpoint(
        doc_sizes.groupBy("origin").agg(expr("sum(size) AS source_size"))
    )
    sources = checkpoint(
        _with_quotas(
            _with_targets(_with_weights(source_sizes, weights), share, max_epochs),
            block_words,
        )
    )
    shard_counts = checkpoint(_draw_sources(sources, shard_blocks, seed))
    spans = checkpoint(
        _join_blocks(
            _choose_blocks(shard_counts, sources, block_words, seed),
            doc_sizes,
            block_words,
        )
    )

    source_expr = "IF(origin = '1', NULL, substring(origin, 2)) AS source"
    doc_usage = doc_sizes.join(
        spans.groupBy("key").agg(expr("sum(n_words) AS taken")), "key", "left"
    )
    report = broadcast_or_salted_join(
        doc_usage,
        sources.select("origin", "source_size", "target"),
        "origin",
        spread_by="key",
    )
    return Mix(
        sources=sources.selectExpr(source_expr, "source_size", "weight", "target"),
        shard_counts=shard_counts.selectExpr("shard", source_expr, "blocks"),
        spans=spans,
        documents=report.selectExpr(
            "doc_id",
            source_expr,
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        ),
        _rows=keyed_docs.select("key", "row"),
        _text=text_col,
    )


def mixed_blocks(mix: Mix) -> DataFrame:
    """Return the mix as training blocks with columns ``shard``, ``slot`` and ``words``."""
    spans_by_doc = mix.spans.groupBy("key").agg(
        expr("collect_list(struct(*)) AS spans")
    )
    words_expr = evaluate_once(f"regexp_extract_all(text, {literal(_WORD)}, 0)")
    slices_expr = "transform(spans, s -> struct(s.shard, s.slot, s.place, slice(words, s.first_word + 1, s.n_words)))"
    return (
        _join_texts(mix, spans_by_doc)
        .selectExpr("spans", f"{words_expr} AS words")
        .selectExpr(f"inline({slices_expr}) AS (shard, slot, place, run)")
        .groupBy("shard", "slot")
        .agg(expr("flatten(sort_array(collect_list(struct(place, run))).run) AS words"))
    )


def mixed_documents(mix: Mix) -> DataFrame:
    """Return the mix in the input schema, with one row per document per epoch in which it is sampled.

    The text is unchanged if the epoch samples all its words. Otherwise it holds the sampled passages in document order.
    """
    doc_epochs = mix.spans.groupBy("key", "epoch", "size").agg(
        expr(
            "IF(sum(n_words) < size, sort_array(collect_list(struct(first_word, n_words))), NULL) AS passages"
        )
    )
    words_expr = f"regexp_extract_all(text, {literal(f'{_WORD}[{_WHITE_SPACE}]*')}, 0)"
    excerpt_expr = "array_join(flatten(transform(passages, p -> slice(words, p.first_word + 1, p.n_words))), '')"
    return (
        _join_texts(mix, doc_epochs)
        .selectExpr(
            "*",
            f"{evaluate_once(f'IF(passages IS NULL, NULL, {words_expr})')} AS words",
        )
        .select(
            _with_field(
                "row", mix._text, expr(f"IF(passages IS NULL, text, {excerpt_expr})")
            ).alias("row")
        )
        .select("row.*")
    )


def permuted_index(index: str, size: str, key: str) -> str:
    """Return SQL that maps ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size and needs no lookup table.
    """
    partner_expr = f"pmod(shiftrightunsigned(xxhash64({key}, pass), 1) - x, {size})"
    swap_expr = (
        f"IF(xxhash64({key}, pass, greatest(x, {partner_expr})) < 0, {partner_expr}, x)"
    )
    return f"aggregate(sequence(1, {_SHUFFLE_PASSES}), bigint({index}), (x, pass) -> {swap_expr})"


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError(
            "There must be weights, and they must be finite and not negative."
        )
    if isinstance(weights, Mapping):
        source_keys = ["1" if name is None else f"0{name}" for name in weights]
        weight = try_element_at(
            map_from_arrays(lit(source_keys), lit(values)), col("origin")
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    weight = get(lit(values), expr(f"int((rank - 1) % {len(values)})"))
    return checkpoint(
        with_row_number(sources, [], ["origin"], "rank")
        .withColumn("weight", weight)
        .drop("rank")
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap_expr = f"{max_epochs} * source_size"
    scale = 0.0
    while True:
        is_capped = f"weight * double('{scale}') > {cap_expr}"
        remaining_expr = f"double('{share}') * sum(source_size) - sum(IF({is_capped}, {cap_expr}, 0))"
        (new_scale,) = sources.selectExpr(
            f"try_divide({remaining_expr}, sum(IF({is_capped}, 0, weight)))"
        ).first()
        if new_scale is None or new_scale <= scale:
            return sources.selectExpr(
                "*", f"least(weight * double('{scale}'), {cap_expr}) AS target"
            )
        scale = new_scale


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's ``quota`` (rounded target), ``epoch_blocks`` and ``draws`` (blocks needed for the quota)."""
    last_epoch_blocks_expr = (
        f"(quota % source_size + {block_words - 1}) DIV {block_words}"
    )
    return sources.selectExpr(
        "*",
        "bigint(round(target)) AS quota",
        f"(source_size + {block_words - 1}) DIV {block_words} AS epoch_blocks",
        f"IF(quota = 0, 0, quota DIV source_size * epoch_blocks + {last_epoch_blocks_expr}) AS draws",
    )


def _draw_sources(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Assign a source to each slot, and return the number of ``blocks`` and their ``slots`` per shard and source.

    The counts are multinomial, conditioned on each source's total, because independent draws would miss the targets
    and exceed the caps. Sampling is without replacement: each source gets one index (``ticket``) per required block,
    and a permutation maps these indexes to slots.
    """
    (n_slots,) = sources.selectExpr("coalesce(sum(draws), 0)").first()
    active_sources = sources.filter("draws > 0").select("origin", "draws")
    return (
        with_running_total(
            active_sources,
            [],
            ["origin"],
            "shiftright(xxhash64(origin), 54)",
            "draws",
            "end",
        )
        .selectExpr(
            "origin",
            "end",
            f"explode(sequence(end - draws, end - 1, {_DRAWS_PER_ROW})) AS first",
        )
        .repartition(n_slots // (16 * _DRAWS_PER_ROW) + 1)
        .selectExpr(
            "origin",
            f"explode(sequence(first, least(first + {_DRAWS_PER_ROW}, end) - 1)) AS ticket",
        )
        .selectExpr(
            "origin",
            f"{permuted_index('ticket', str(max(n_slots, 1)), str(seed))} AS position",
        )
        .groupBy("origin", expr(f"position DIV {shard_blocks} AS shard"))
        .agg(
            expr("count(*) AS blocks"),
            expr(f"sort_array(collect_list(int(position % {shard_blocks}))) AS slots"),
        )
    )


def _choose_blocks(
    shard_counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each slot a ``block`` index and a word limit (``wanted``). An epoch's partial block comes last."""
    draws = with_running_total(
        shard_counts, ["origin"], ["shard"], "shard DIV 4096", "blocks", "end"
    ).selectExpr(
        "origin",
        "shard",
        "end - blocks AS earlier",
        "posexplode(slots) AS (within, slot)",
    )
    full_blocks_expr = f"source_size DIV {block_words}"
    return (
        broadcast_or_salted_join(
            draws,
            sources.select("origin", "source_size", "quota", "epoch_blocks"),
            "origin",
            "shard",
        )
        .selectExpr(
            "*",
            "(earlier + within) DIV epoch_blocks AS epoch",
            "(earlier + within) % epoch_blocks AS turn",
        )
        .selectExpr("*", f"xxhash64({seed}, origin, epoch) AS shuffle")
        .selectExpr(
            "origin",
            "shard",
            "slot",
            "epoch",
            f"least({block_words}, quota - epoch * source_size - turn * {block_words}) AS wanted",
            evaluate_once(
                f"IF(turn < {full_blocks_expr}, {permuted_index('turn', full_blocks_expr, 'shuffle')}, turn)"
            )
            + " AS block",
        )
    )


def _join_blocks(slots: DataFrame, doc_sizes: DataFrame, block_words: int) -> DataFrame:
    """Join slots to the document spans in their blocks.

    Keys are uniform hashes, so bucketing the running total by key prefix avoids skew even for the largest source.
    """
    bucket_expr = "substring(hex(key), 1, 3)"
    doc_offsets = with_running_total(
        doc_sizes.filter("size > 0"), ["origin"], ["key"], bucket_expr, "size", "end"
    )
    blocks_expr = f"explode(sequence((end - size) DIV {block_words}, (end - 1) DIV {block_words})) AS block"
    return (
        doc_offsets.selectExpr("*", blocks_expr)
        .join(slots, ["origin", "block"])
        .selectExpr("*", f"greatest(end - size, block * {block_words}) AS position")
        .selectExpr(
            "shard",
            "slot",
            f"int(position % {block_words}) AS place",
            f"int(least(end, block * {block_words} + wanted) - position) AS n_words",
            "key",
            "doc_id",
            "size",
            "epoch",
            "int(position - (end - size)) AS first_word",
        )
        .filter("n_words > 0")
    )


def _join_texts(mix: Mix, sampled_docs: DataFrame) -> DataFrame:
    return (
        mix._rows.dropDuplicates(["key"])
        .join(sampled_docs, "key")
        .withColumn("text", col("row")[mix._text])
    )


def _with_field(struct_col: str, field_name: str, value: Column) -> Column:
    return col(struct_col).withField("`" + field_name.replace("`", "``") + "`", value)
