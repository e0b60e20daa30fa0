from demandlake.llm import queries
from demandlake.llm.line_dedup import drop_boilerplate_lines, url_host
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_doc,
    make_edge_case_documents,
    fetch_sql_rows,
    table,
    with_conflicting_columns,
)


def test_query_matches_reference_sql(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir)
    expected = fetch_sql_rows("texts_without_boilerplate", documents=docs)
    assert_same_rows(queries.texts_without_boilerplate(spark, sample_dir), expected)
    assert any(n_lines_dropped for *_, n_lines_dropped in expected)


def test_line_frequency_is_computed_per_host(spark):
    small_host_pages = [
        ("https://www.Small.example", "Menu\nx\n\n Menu\r"),
        ("http://small.example", "Menu"),
    ]
    texts = ["Menu\nMenu\nMenu", "Menu\ny", "z", None]
    large_host_pages = [("https://large.example/", text) for text in texts]
    rows = [
        (n, *page)
        for n, page in enumerate(
            [*small_host_pages, *large_host_pages, ("no url", "Menu")]
        )
    ]
    pages = table(spark, rows, "doc_id BIGINT, url STRING, text STRING")
    cleaned = drop_boilerplate_lines(pages, url_host("url"), max_ratio=0.5, min_pages=2)
    assert [
        row[1:]
        for row in collect_sorted_rows(cleaned, "doc_id", "text", "n_lines_dropped")
    ] == [
        ("x\n", 2),
        ("", 1),
        *((text, 0) for text in [*texts, "Menu"]),
    ]


def test_handles_edge_case_rows_and_hot_keys(spark, as_if_large):
    pages = [
        make_doc(
            n % 7 or None,
            f"Home\n\nstory {n % 20}\nend {n % 4}",
            source=["a", "b", None][n % 3],
        )
        for n in range(90)
    ]
    docs = table(spark, pages + make_edge_case_documents())
    cleaned = drop_boilerplate_lines(with_conflicting_columns(docs))
    assert cleaned.columns == with_conflicting_columns(docs).columns
    expected = fetch_sql_rows("texts_without_boilerplate", documents=docs)
    actual = cleaned.select(
        "doc_id", "source", "text", "n_lines_dropped", "key", "facts"
    )
    assert_same_rows(actual, [(*row, "extra", "extra") for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate_lines(table(spark, [])).collect() == []
