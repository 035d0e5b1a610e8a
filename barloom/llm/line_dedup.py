"""Boilerplate removal: drop lines that appear on too large a fraction of a site's pages.

Only line hashes are shuffled for counting. If the boilerplate set across all sites is small, it is collected and
inlined in the query. Otherwise each text is shuffled once to join it with the indices of the lines to remove.
"""

from pyspark.sql import DataFrame

from barloom.functions.expressions import aggregate, derive, literal, is_in, project
from barloom.llm.frames import unwrap_columns, wrap_columns
from barloom.llm.hot_keys import HotKeys
from barloom.sources.scratch import materialize

MAX_LISTED_LINES = 20_000

_PAGE_KEY = ["id_hash", "content_hash"]
_LINES = r"split(original.text, '\n')"
_WHITESPACE = literal(" \t\r\v\f")
_TRIMMED_LINES = f"transform({_LINES}, line -> btrim(line, {_WHITESPACE}))"
_LINE_HASHES = (
    f"transform({_TRIMMED_LINES}, line -> if(line = '', NULL, xxhash64(site, line)))"
)


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    ratio: float = 0.01,
    min_pages: int = 3,
    count_as: str | None = "lines_removed",
) -> DataFrame:
    """Remove each site's boilerplate from ``text`` and report the number of removed lines in column ``count_as``.

    A line is boilerplate for a ``site`` (a SQL expression, such as a host name) if it appears on more than
    ``ratio`` of the site's pages and on at least ``min_pages`` pages, which protects small sites. Lines are split
    on line feeds and trimmed for comparison. A line counts once per page, but every occurrence is removed.
    Blank lines and all other content are preserved byte for byte.

    Every row is returned, even if all its lines are removed. Null and empty texts count as pages and are left
    unchanged, null is treated as a separate site, and duplicate rows each count as a page. Other columns pass
    through, except that an existing column named ``count_as`` is overwritten.
    """
    pages = wrap_columns(
        docs,
        id_hash="xxhash64(doc_id)",
        content_hash=f"xxhash64({site}, text)",
        site=f"xxhash64({site})",
    )
    line_hashes = materialize(
        project(pages, *_PAGE_KEY, "site", lines=_LINE_HASHES), "line-hashes"
    )
    boilerplate = _find_boilerplate_lines(line_hashes, ratio, min_pages)
    if boilerplate.count() <= MAX_LISTED_LINES:
        is_boilerplate = is_in("line", (row.line for row in boilerplate.collect()))
        flagged = derive(
            pages,
            lost=f"array_compact(transform({_LINE_HASHES}, (line, no) -> if({is_boilerplate}, no, NULL)))",
        )
    else:
        exploded = line_hashes.selectExpr(
            *_PAGE_KEY, "site", "posexplode(lines) AS (no, line)"
        )
        hot_keys = HotKeys(boilerplate, ["site", "line"], "pages")
        matches = hot_keys.join(exploded, boilerplate, "id_hash, no", "left_semi")
        flagged = pages.join(
            materialize(
                aggregate(matches, _PAGE_KEY, lost="collect_set(no)"), "losses"
            ),
            _PAGE_KEY,
            "left",
        )

    retained_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), lost), no -> lines[no])"
    )
    cleaned_text = (
        rf"transform(array({_LINES}), lines -> array_join({retained_lines}, '\n'))[0]"
    )
    count_column = {count_as: "coalesce(array_size(lost), 0)"} if count_as else {}
    return unwrap_columns(
        flagged,
        text=f"if(array_size(lost) > 0, {cleaned_text}, original.text)",
        **count_column,
    )


def _find_boilerplate_lines(
    line_hashes: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``site`` and ``line`` hashes to remove, with their ``pages`` count. Line hashes include the site."""
    site_sizes = materialize(
        aggregate(line_hashes, ["site"], site_pages="count(*)"), "site-sizes"
    )
    page_lines = derive(
        line_hashes, line="explode(array_distinct(array_compact(lines)))"
    )
    frequent_lines = aggregate(page_lines, ["site", "line"], pages="count(*)").filter(
        f"pages >= {min_pages}"
    )
    with_site_sizes = HotKeys(site_sizes, ["site"], "site_pages").join(
        frequent_lines, site_sizes, "line"
    )
    boilerplate = with_site_sizes.filter(
        f"pages / site_pages > {literal(float(ratio))}"
    )
    return materialize(boilerplate.select("site", "line", "pages"), "boilerplate")
