import hashlib

from bandscope.llm.exact_dedup import deduplicate, drop_copies


def as_set(df):
    return sorted(tuple(r) for r in df.select("doc_id", "keep_id", "group_size", "kept").collect())


def test_largest_id_of_equal_texts_stays(make_docs):
    found = deduplicate(make_docs([(1, "a"), (5, "a"), (3, "a"), (2, "b"), (4, None), (6, "")]))
    assert as_set(found) == [
        (1, 5, 3, False),
        (2, 2, 1, True),
        (3, 5, 3, False),
        (4, 6, 2, False),
        (5, 5, 3, True),
        (6, 6, 2, True),
    ]
    digests = {r.doc_id: r.text_sha256 for r in found.collect()}
    assert digests[1] == hashlib.sha256(b"a").hexdigest() and digests[4] == hashlib.sha256(b"").hexdigest()


def test_index_remembers_earlier_deliveries(spark, make_docs):
    index = "seen_texts_test"
    spark.sql(f"DROP TABLE IF EXISTS {index}")
    deduplicate(make_docs([(1, "a"), (2, "b")]), index).collect()
    second = deduplicate(make_docs([(7, "a"), (8, "c"), (9, "c")]), index)
    assert as_set(second) == [(7, 1, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
    assert spark.table(index).count() == 3
    spark.sql(f"DROP TABLE {index}")


def test_drop_copies_keeps_columns_and_one_row_of_each_text(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    texts = [r.text or "" for r in left.collect()]
    assert sorted(texts) == sorted({t or "" for _, t in odd_rows})


def test_no_python_in_the_plan(make_docs):
    plan = deduplicate(make_docs([(1, "a")]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_empty_table(make_docs):
    assert deduplicate(make_docs([])).count() == 0


def test_a_repeated_delivery_decides_the_same(spark, make_docs):
    index = "digests_of_repeated_delivery"
    deduplicate(make_docs([(1, "old")]), index, delivery="monday")
    docs = make_docs([(2, "old"), (3, "new"), (4, "new")])
    runs = [sorted(map(tuple, deduplicate(docs, index, delivery="tuesday").collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    assert {r[0]: r[3] for r in runs[0]} == {2: False, 3: False, 4: True}
    spark.sql(f"DROP TABLE {index}")


def test_no_tables_are_left_behind(spark, make_docs):
    before = len(spark.catalog.listTables())
    assert deduplicate(make_docs([(1, "a"), (2, "a")])).where("kept").count() == 1
    assert len(spark.catalog.listTables()) == before
