import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, make_documents, prose, tmp_path_factory):
    """Documents with one fault each, among clean ones. All insults and credentials are made up."""
    root = str(tmp_path_factory.mktemp("tables"))
    texts = {i: prose(60, i) + (" idiot moron" if i % 5 == 0 else "") for i in range(300)}
    texts |= {500: prose(60, 1), 501: prose(60, 2) + " " + prose(40, 9999), 502: prose(60, 502) + " password=abcdefgh1", 503: None, 504: ""}
    docs = make_documents(texts, {i: f"s{i % 3}" for i in texts})
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, prose(40, 9999))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_takes_its_own_faults_out(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, [{r["doc_id"] for r in docs.collect()}]
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        assert docs.columns[: len(columns)] == columns
        ids.append({r["doc_id"] for r in docs.collect()})
        if n == 3:
            assert [r["text"] for r in docs.where("doc_id = 502").collect()][0].endswith(" [removed]")
    gone = [a - b for a, b in zip(ids, ids[1:])]
    assert gone[0] == set(range(0, 300, 5)) and gone[1:4] == [{500}, {501}, set()]


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []


def test_one_row_of_each_group_stays(spark, make_documents, prose, folder):
    docs = make_documents({1: prose(50, 1), 2: prose(50, 1), 3: prose(50, 3), 4: ""})
    unnamed = [make_documents({None: t}) for t in (prose(50, 3), prose(50, 5), prose(50, 5) + " more", None)]
    for more in (docs, *unnamed, *unnamed):
        docs = docs.union(more)
    left = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
    assert sorted(r["doc_id"] for r in left if r["doc_id"]) == [1, 3, 4]
    texts = [r["text"] for r in left if not r["doc_id"]]
    assert len(texts) == 2 and None in texts and texts != [None, None]


def test_run(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() > 150
