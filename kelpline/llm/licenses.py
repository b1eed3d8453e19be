"""License detection using an exact set-similarity join of text blocks and notice templates, in Spark built-ins.

Tokens are word bigrams, since single words such as 'the' and 'license' match by chance. Blocks are overlapping
word windows, twice as long as the longest template, so every notice is fully contained in one block regardless
of line breaks. A block matches if it contains at least the threshold fraction of a template's tokens.

The join follows PPJoin (Xiao et al., WWW 2008). Tokens are ordered by ascending corpus frequency, and prefix,
length and positional filters prune pairs that cannot reach the required overlap, with no false negatives.
Tokens that appear in no template cannot contribute to an overlap and are dropped during the scan.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from kelpline.llm.corpus import ROW_KEY, row_key, create_literal_table
from kelpline.llm.expressions import (
    index_range,
    let,
    lower_ascii,
    min_count_for_fraction,
    extract_words,
)
from kelpline.llm.license_notices import PHRASES, TEMPLATES
from kelpline.operators.joins import join_lookup
from kelpline.sources.scratch import materialize

# A word is a run of lowercase letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Templates are broadcast, so their total word count is capped.
MAX_TEMPLATE_WORDS = 1 << 17


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _scan(
    docs: DataFrame, tokens: Sequence[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Extract ``n_words``, phrase ``mentions`` and template token ``hits`` from each text."""
    first_words = sorted({_tokenize(text)[0] for text in (*tokens, *phrases)})

    def scan_words(words: Column) -> Column:
        def ngram_at(pos: Column, length: int) -> Column:
            return array_join(F.slice(words, pos + 1, length), " ")

        def match_phrase(pos: Column, phrase: list[str], label: str) -> Column:
            mention = struct(pos.alias("place"), lit(label).alias("label"))
            return when(
                (words[pos] == phrase[0])
                & (ngram_at(pos, len(phrase)) == " ".join(phrase)),
                mention,
            )

        def find_mentions(pos: Column) -> Column:
            typed_null = lit(None).cast("struct<place:int,label:string>")
            return array(
                typed_null,
                *(
                    match_phrase(pos, _tokenize(phrase), label)
                    for phrase, label in phrases.items()
                ),
            )

        def build_result(positions: Column) -> Column:
            bigrams = transform(
                positions,
                lambda pos: struct(pos.alias("place"), ngram_at(pos, 2).alias("token")),
            )
            return struct(
                size(words).cast("long").alias("n_words"),
                array_compact(flatten(transform(positions, find_mentions))).alias(
                    "mentions"
                ),
                F.filter(bigrams, lambda bigram: bigram["token"].isin(*tokens)).alias(
                    "hits"
                ),
            )

        return let(
            F.filter(
                index_range(size(words)), lambda pos: words[pos].isin(first_words)
            ),
            build_result,
        )

    return docs.select(
        *row_key(),
        inline(
            transform(
                array(extract_words(lower_ascii("text"), _WORD_PATTERN)), scan_words
            )
        ),
    )


def _rank_tokens_by_frequency(hits: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Assign each template token a ``rank`` that increases with its corpus frequency."""
    token_counts = vocabulary.join(
        broadcast(hits.groupBy("token").count()), "token", "left"
    )
    return token_counts.select(
        "token",
        (coalesce("count", lit(0)) * MAX_TEMPLATE_WORDS + col("number")).alias("rank"),
    )


def _collect_sorted_ranks(
    df: DataFrame, keys: Sequence[str], token_ranks: DataFrame, output_col: str
) -> DataFrame:
    return (
        df.join(broadcast(token_ranks), "token")
        .groupBy(*keys)
        .agg(sort_array(collect_set("rank")).alias(output_col))
    )


def containment_join(
    blocks: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Join blocks to templates where ``held`` contains at least a ``threshold`` fraction of the ``wanted`` tokens.

    Both columns are ascending arrays of distinct ranks. Each matching pair is returned once, with the columns of
    both sides and its ``containment``. The templates are broadcast, so the caller must limit their size.
    """
    block_size = size("held")
    template_size = size("wanted")
    min_overlap = col("needed")
    templates = templates.withColumn(
        "needed", min_count_for_fraction(template_size, threshold)
    )
    global_min_overlap = lit(templates.agg(F.min("needed")).first()[0]).cast("int")

    # Prefix filter: if two sets share n tokens, one of those is followed by at least n - 1 tokens in each set.
    prefixes = templates.select(
        "*",
        posexplode(F.slice("wanted", 1, template_size - min_overlap + 1)).alias(
            "i", "rank"
        ),
    )
    probes = blocks.filter(block_size >= global_min_overlap)
    probes = probes.select(
        "*",
        posexplode(F.slice("held", 1, block_size - global_min_overlap + 1)).alias(
            "j", "rank"
        ),
    )

    i, j = col("i"), col("j")
    is_long_enough = block_size >= min_overlap
    can_reach_overlap = least(template_size - i, block_size - j) >= min_overlap
    is_first_shared = ~arrays_overlap(F.slice("wanted", 1, i), F.slice("held", 1, j))
    overlap = size(array_intersect("wanted", "held"))
    candidates = probes.join(broadcast(prefixes), "rank").filter(
        is_long_enough & can_reach_overlap & is_first_shared
    )
    return (
        candidates.filter(overlap >= min_overlap)
        .withColumn("containment", overlap / template_size)
        .drop("rank", "i", "j", "needed")
    )


def _format_labels(*label_arrays: Column) -> Column:
    return array_join(sort_array(array_distinct(concat(*label_arrays))), ",")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Label each row with the licenses detected in its text by phrase or template matching.

    - ``n_words``, ``n_base``: the number of words and of phrase matches.
    - ``first_word``, ``last_word``: zero-based word positions of the first and last phrase match.
    - ``base_labels`` (phrases only), ``labels`` (phrases and templates): distinct, sorted and comma-separated.
    - ``matches``: the block start position, template index, label and containment of each template match.
    - ``score``: the highest containment, or 0 if no template matches.

    A null or empty text has no words and no labels. Long texts are not truncated, and the threshold is inclusive.
    Duplicate rows and rows with a null id are labelled like any other. Other columns are ignored, and empty input
    produces no rows.
    """
    spark = docs.sparkSession
    template_words = [_tokenize(text) for _, text in templates]
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if (
        min(map(len, template_words), default=0) < 2
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"give templates of at least two words each and at most {MAX_TEMPLATE_WORDS} in all"
        )
    entries = [
        {"template": index, "label": templates[index][0], "token": " ".join(bigram)}
        for index, words in enumerate(template_words)
        for bigram in pairwise(words)
    ]
    tokens = sorted({entry["token"] for entry in entries})
    vocabulary = [
        {"token": token, "number": index} for index, token in enumerate(tokens)
    ]

    scanned = materialize(_scan(docs, tokens, phrases))
    hits = scanned.select(*ROW_KEY, inline("hits"))
    token_ranks = materialize(
        _rank_tokens_by_frequency(
            hits, create_literal_table(spark, vocabulary, "token:string,number:int")
        )
    )
    templates_df = create_literal_table(
        spark, entries, "template:int,label:string,token:string"
    )
    templates_df = _collect_sorted_ranks(
        templates_df, ["template", "label"], token_ranks, "wanted"
    )

    stride = max(map(len, template_words))
    block_start = col("place") - col("place") % stride
    block_hits = hits.withColumn(
        "block", explode(array(block_start - stride, block_start))
    ).filter("block >= 0")
    matches = containment_join(
        _collect_sorted_ranks(block_hits, [*ROW_KEY, "block"], token_ranks, "held"),
        templates_df,
        threshold,
    )
    match = struct("block", "template", "label", "containment")
    matches = matches.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(match)).alias("matches")
    )

    joined = join_lookup(scanned.drop("hits"), matches, ROW_KEY, "left")
    return joined.withColumn("matches", coalesce("matches", array())).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.place").cast("long").alias("first_word"),
        array_max("mentions.place").cast("long").alias("last_word"),
        _format_labels(col("mentions.label")).alias("base_labels"),
        _format_labels(col("mentions.label"), col("matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
        "matches",
    )
