"""Extract the main text of web pages by inferring each host's template from its pages.

1. A token's *occurrence vector* holds its count on each page of the host. Frequent tokens with the same
   vector form an *equivalence class*: they were probably generated by the same part of the template.
2. A class is valid if it contains markup, its tokens always occur in the same order, and it lies within a
   single gap of every more frequent class.
3. Valid classes are nested under their enclosing elements to form the template. The remaining gaps are its
   slots. The article is the deepest template element whose slots contain most of the host's non-link text.
4. The text in those slots is extracted from each page, excluding static template text and anything the markup
   identifies as boilerplate, such as menus, adverts and comments.

Vectors are compared by XOR-combined hashes, which are partially aggregated before the shuffle, so a hot host
adds no cost beyond its row count. Only a host's frequent tokens are collected into a single task, and their
number doesn't grow with its page count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    lower,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from txlens.llm.arrays import make_text_udf
from txlens.llm.columns import text_or_empty
from txlens.llm.html_tokens import (
    ARTICLE_TAGS,
    CONTAINER_TAGS,
    OPEN,
    ROOT,
    TEXT,
    Token,
    tokenize_page,
)
from txlens.operators.partitioning import SkewJoinSalter
from txlens.sources.scratch import materialise, materialise_columns

MIN_CLASS_PAGES = 3
MIN_CLASS_SHARE = 0.1
ARTICLE_SHARE = 2 / 3
MENU_LINK_SHARE = 0.8
MAX_BROADCAST_TOKENS = 2_000_000

_TOKEN_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "parent": pa.int64(),
        "tag": pa.string(),
        "is_text": pa.bool_(),
        "uses": pa.int32(),
        "chars": pa.int32(),
        "link_chars": pa.int32(),
    }
)
_OUTLINE_TYPE = pa.struct(
    {"tokens": pa.list_(_TOKEN_TYPE), "sequence": pa.list_(pa.int32())}
)


def extract_main_text(
    pages: DataFrame, broadcast_tokens: int = MAX_BROADCAST_TOKENS
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from the full ``html`` of each input row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a
    blank line. Templates are broadcast up to ``broadcast_tokens`` tokens; above that, a salted join is used.

    A page with no matching template, because its URL is null or its host has too few pages, falls back to
    single-page extraction, which treats no text as static. So does a page whose whole article would count as
    template text, such as one of many copies. Null or empty html gives empty text. Duplicate pages count once
    and get the same text. If two elements tie, neither is selected as the article and both are kept. Other
    columns are ignored. Empty input gives no rows.
    """
    host = lower(
        regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    )
    pages_with_host = pages.select(
        "page_id", "url", host.alias("host"), text_or_empty("html").alias("html")
    )
    outlines = _build_outlines(pages_with_host.where("host != ''"))
    classes = materialise(_find_equivalence_classes(outlines))
    invalid_classes = _find_invalid_classes(outlines, classes, broadcast_tokens)
    templates = (
        classes.join(
            invalid_classes.withColumn("invalid", lit(True)), ["host", "class"], "left"
        )
        .groupBy("host")
        .applyInArrow(
            _build_host_template, "host string, article long, fixed array<long>"
        )
    )
    joined = _join_by_host(
        pages_with_host, templates, "size(fixed)", broadcast_tokens, ["page_id", "url"]
    )

    def extract_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(_extract_slot_text, *(column.to_pylist() for column in columns)),
            pa.string(),
        )

    text = make_text_udf(lambda: extract_batch, pa.string())(
        col("html"), col("article"), col("fixed")
    )
    return joined.select("page_id", "url", text.alias("text"))


class _TokenStats(NamedTuple):
    """Statistics for one token, aggregated over a page or a host."""

    token: int
    parent: int
    tag: str | None
    is_text: bool
    uses: int
    chars: int
    link_chars: int


def _aggregate_tokens(tokens: list[Token]) -> list[_TokenStats]:
    """Return statistics for each distinct token on a page, in order of first occurrence."""
    by_key: dict[int, list] = {}
    for token in tokens:
        if stats := by_key.get(token.key):
            stats[4:] = (
                stats[4] + 1,
                stats[5] + token.chars,
                stats[6] + token.link_chars,
            )
        else:
            tag = token.content if token.kind == OPEN else None
            by_key[token.key] = [
                token.key,
                token.parent.key,
                tag,
                token.kind == TEXT,
                1,
                token.chars,
                token.link_chars,
            ]
    return list(map(_TokenStats._make, by_key.values()))


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Materialise each deduplicated page's distinct ``tokens``, and its ``sequence`` as indices into that list."""

    def build_outline(source: str) -> tuple[list[_TokenStats], list[int]]:
        tokens = tokenize_page(source)
        token_stats = _aggregate_tokens(tokens)
        index_by_key = {stats.token: i for i, stats in enumerate(token_stats)}
        return token_stats, [index_by_key[token.key] for token in tokens]

    def build_outline_batch(sources: pa.Array) -> pa.Array:
        return pa.array(map(build_outline, sources.to_pylist()), _OUTLINE_TYPE)

    outline = make_text_udf(lambda: build_outline_batch, _OUTLINE_TYPE)(col("html"))
    rows = pages.select(
        "host", xxhash64("html").alias("page"), outline.alias("outline")
    )
    return materialise_columns(
        rows.dropDuplicates(["host", "page"]).select("host", "page", "outline.*"),
        "outlines",
    )


def _find_equivalence_classes(outlines: DataFrame) -> DataFrame:
    """Find the frequent multi-token classes that contain markup, with ``members`` sorted by average position."""
    page_tokens = outlines.select(
        "host", "page", posexplode("tokens").alias("place", "part")
    ).select("*", "part.*")
    tokens = (
        page_tokens.groupBy("host", "token", "parent", "tag", "is_text")
        .agg(
            count("*").alias("pages"),
            bit_xor(xxhash64("page", "uses")).alias("vector"),
            *(
                F.sum(name).alias(name)
                for name in ("place", "uses", "chars", "link_chars")
            ),
        )
        .where(col("pages") >= MIN_CLASS_PAGES)
    )
    host_page_counts = outlines.groupBy("host").agg(count("*").alias("host_pages"))
    return (
        SkewJoinSalter(outlines, "host")
        .join(tokens, host_page_counts, ["token"])
        .where(col("pages") >= MIN_CLASS_SHARE * col("host_pages"))
        .groupBy("host", col("vector").alias("class"), "pages", "uses")
        .agg(
            sort_array(collect_list(struct("place", *_TokenStats._fields))).alias(
                "members"
            )
        )
        .where("size(members) > 1 AND exists(members, member -> NOT member.is_text)")
    )


def _find_invalid_classes(
    outlines: DataFrame, classes: DataFrame, broadcast_tokens: int
) -> DataFrame:
    """Return the ``(host, class)`` pairs that are out of order or incorrectly nested on any page."""
    # Sort outer classes first: by page count descending, then by occurrence count ascending.
    sortable_class = struct(
        -col("pages"), "uses", "class", col("members.token").alias("tokens")
    )
    host_classes = classes.groupBy("host").agg(
        sort_array(collect_list(sortable_class)).alias("classes")
    )
    rows = _join_by_host(
        outlines,
        host_classes,
        "size(flatten(classes.tokens))",
        broadcast_tokens,
        ["page"],
    )

    def validate_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            invalid = set()
            for host, sequence, class_ids, class_tokens in zip(*batch.columns):
                page, *ranked = (
                    tokens.values.to_numpy().tolist()
                    for tokens in (sequence, *class_tokens)
                )
                invalid.update(
                    (host.as_py(), class_ids[i].as_py())
                    for i in _find_invalid_page_classes(page, ranked)
                )
            if invalid:
                yield pa.record_batch(
                    list(map(pa.array, zip(*invalid))), ["host", "class"]
                )

    sequence = expr("transform(sequence, at -> tokens[at].token) AS sequence")
    to_validate = rows.where("classes IS NOT NULL").select(
        "host", sequence, "classes.class", "classes.tokens"
    )
    return to_validate.mapInArrow(
        validate_classes, "host string, class long"
    ).distinct()


def _find_invalid_page_classes(
    sequence: list[int], classes: list[list[int]]
) -> set[int]:
    """Return the indices of ``classes`` (outermost first) that are out of order or cross an outer class on a page."""
    token_lookup = {
        token: (rank, pos)
        for rank, tokens in enumerate(classes)
        for pos, token in enumerate(tokens)
    }
    expected_pos, invalid = {}, set()
    for rank, pos in filter(None, map(token_lookup.get, sequence)):
        if expected_pos.pop(rank, 0) != pos:
            invalid.add(rank)
        invalid.update(
            [
                inner_rank
                for inner_rank in expected_pos
                if inner_rank > rank and rank not in invalid
            ]
        )
        if pos + 1 < len(classes[rank]):
            expected_pos[rank] = pos + 1
    return invalid


def _build_host_template(classes: pa.Table) -> pa.Table:
    """Build a host's template: its ``article`` element and the ``fixed`` tokens (static text and menus) to skip."""
    groups = [
        [_TokenStats(*map(row.get, _TokenStats._fields)) for row in rows]
        for rows in classes["members"].to_pylist()
    ]
    stats_by_key = {stats.token: stats for members in groups for stats in members}
    children = defaultdict(list)
    for members, is_invalid in zip(groups, classes["invalid"].to_pylist()):
        if not is_invalid:
            children[members[0].parent] += [stats.token for stats in members]
    reachable, stack = [], children.pop(ROOT, [])
    while stack:
        reachable.append(stack.pop())
        stack += children.pop(reachable[-1], [])
    static_texts = [
        stats_by_key[token] for token in reachable if stats_by_key[token].is_text
    ]
    for text in static_texts:
        ancestor = text
        while ancestor := stats_by_key.get(ancestor.parent):
            net_counts = {
                "chars": ancestor.chars - text.chars,
                "link_chars": ancestor.link_chars - text.link_chars,
            }
            stats_by_key[ancestor.token] = ancestor._replace(**net_counts)
    template = [stats_by_key[token] for token in reachable]
    article = _find_article_element(template) if template else None
    excluded_keys = [stats.token for stats in static_texts] + _find_menus(template)
    return pa.table(
        {
            "host": classes["host"][:1],
            "article": pa.array([article], pa.int64()),
            "fixed": pa.array([excluded_keys], pa.list_(pa.int64())),
        }
    )


def _find_article_element(nodes: Iterable[_TokenStats]) -> int:
    """Find the article by descending while exactly one container has an article tag or most of the non-link text."""
    children, non_link_chars = defaultdict(list), {}
    for node in nodes:
        children[node.parent].append(node)
        non_link_chars[node.token] = node.chars - node.link_chars
    article, total = ROOT, sum(non_link_chars[node.token] for node in children[ROOT])
    while True:
        containers = [
            node
            for node in children[article]
            if node.tag in CONTAINER_TAGS and non_link_chars[node.token]
        ]
        tagged = [node for node in containers if node.tag in ARTICLE_TAGS]
        candidates = tagged or [
            node
            for node in containers
            if non_link_chars[node.token] >= ARTICLE_SHARE * total
        ]
        has_title = any(
            node.tag == "h1" and non_link_chars[node.token]
            for node in children[article]
        )
        if len(candidates) != 1 or (has_title and not tagged):
            return article
        article, total = candidates[0].token, non_link_chars[candidates[0].token]
        if candidates[0].tag == "article":
            return article


def _find_menus(nodes: Iterable[_TokenStats]) -> list[int]:
    """Return the keys of lists and containers with high link density."""
    menu_tags = CONTAINER_TAGS | {"ol", "ul"}
    return [
        node.token
        for node in nodes
        if node.tag in menu_tags and node.link_chars > MENU_LINK_SHARE * node.chars
    ]


def _extract_slot_text(
    source: str, article: int | None, fixed: list[int] | None
) -> str:
    tokens = tokenize_page(source)
    if article is not None and (
        text := _extract_element_text(tokens, article, set(fixed))
    ):
        return text
    token_stats = _aggregate_tokens(tokens)
    article = _find_article_element(token_stats)
    return _extract_element_text(
        tokens, article, set(_find_menus(token_stats) if article == ROOT else ())
    )


def _extract_element_text(tokens: list[Token], article: int, fixed: set[int]) -> str:
    included_keys, blocks = {article}, []
    for token in tokens:
        if (
            token.parent.key in included_keys
            and not token.furniture
            and token.key not in fixed
        ):
            (
                blocks.append(token.content)
                if token.kind == TEXT
                else included_keys.add(token.key)
            )
    return "\n\n".join(blocks)


def _join_by_host(
    df: DataFrame, lookup: DataFrame, size_expr: str, limit: int, id_cols: list[str]
) -> DataFrame:
    """Left-join ``lookup`` on host: broadcast if its total size, from ``size_expr``, fits ``limit``, else salted."""
    lookup = materialise(lookup)
    if (lookup.selectExpr(f"sum({size_expr} + length(host))").first()[0] or 0) <= limit:
        return df.join(broadcast(lookup), "host", "left")
    return SkewJoinSalter(df, "host").join(df, lookup, id_cols, "left")
