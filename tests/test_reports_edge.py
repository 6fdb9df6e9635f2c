"""Reports on a handful of rows with nulls, unknown topics and junk dates."""

import pytest

from newslens.operators import reports, sketches


@pytest.fixture(scope="module")
def tagged(spark):
    rows = [
        (0, "2021-01-05", "a", "['Ann Lee', 'Bo Wu']", 0),
        (1, "2021-01-20", "a", "['Ann Lee']", 0),
        (2, "2021-02-01", "b", "['Ann Lee', \"Pat O'Neil\"]", 1),
        (3, "2021-03-15", "b", "[]", 0),
        (4, "junk", None, None, 1),
        (5, "2021-02-02", "b", "['Bo Wu']", 9),
        (6, "2021-02-03", "B ", "['Bo Wu', 'Bo Wu']", 1),
        (7, "2021-02-04", "a", "['Ann Lee']", None),
    ]
    return spark.createDataFrame(
        rows, "crt long, published_date string, section string, persons string, topic int")


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(
        [(i, [f"t{i}"], [1.0], None if i == 2 else f"topic_{i}") for i in range(3)],
        "topic_id int, terms array<string>, weights array<double>, label string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_count_by_topic(tagged):
    assert _rows(reports.count_by_topic(tagged).fillna(-1)) == [(-1, 1), (0, 3), (1, 3), (9, 1)]


def test_top_topics(tagged, catalog):
    got = [(r.id_of_the_topic, r.appearance_number) for r in
           reports.top_topics(tagged, catalog).collect()]
    assert got == [(0, 3), (1, 3)]


def test_people_counts_are_articles(tagged):
    assert _rows(reports.count_by_person(tagged)) == [("Ann Lee", 4), ("Bo Wu", 3),
                                                      ("Pat O'Neil", 1)]
    top = [(r.name, r.appearance_number) for r in reports.top_people(tagged, k=2).collect()]
    assert top == [("Ann Lee", 4), ("Bo Wu", 3)]


def test_person_topic_pairs(tagged, catalog):
    got = _rows(reports.count_by_person_topic(tagged).fillna(-1, ["topic"]))
    assert got == [("Ann Lee", -1, 1), ("Ann Lee", 0, 2), ("Ann Lee", 1, 1), ("Bo Wu", 0, 1),
                   ("Bo Wu", 1, 1), ("Bo Wu", 9, 1), ("Pat O'Neil", 1, 1)]
    top = [(r.name, r.appearance_number, r.label)
           for r in reports.top_person_topics(tagged, catalog, k=3).collect()]
    assert top == [("Ann Lee", 2, "topic_0"), ("Ann Lee", 1, "topic_1"), ("Bo Wu", 1, "topic_0")]


def test_month_topic_counts_and_timeline(tagged, catalog):
    got = _rows(reports.count_by_month_topic(tagged).fillna("none", ["month"]).fillna(-1))
    assert ("2021-01", 0, 2) in got and ("none", 1, 1) in got and ("2021-02", 9, 1) in got
    timeline = [(r.topic_id, r.published_date, r.appearance_number)
                for r in reports.topic_timeline(tagged, catalog).collect()]
    assert timeline == [(0, "2021-01", 2), (0, "2021-03", 1), (1, None, 1), (1, "2021-02", 2)]


def test_unlabeled_and_per_topic(tagged, catalog):
    got = _rows(reports.unlabeled_topic_articles(tagged, catalog).fillna(-1))
    assert got == [(5, 9, "unknown_topic"), (7, -1, "null_topic")]
    per_topic = _rows(reports.top_people_per_topic(tagged, catalog, k=1))
    assert per_topic == [(0, 1, "Ann Lee", 2), (1, 1, "Ann Lee", 1)]


def test_sections_shares_and_change(tagged, catalog):
    sections = _rows(reports.section_topic_counts(tagged, catalog).fillna("none"))
    assert sections == [("B ", 1, 1), ("a", 0, 2), ("b", 0, 1), ("b", 1, 1), ("none", 1, 1)]
    shares = {(r.month, r.topic_id): r.share for r in
              reports.topic_share_by_month(tagged, catalog).collect()}
    assert shares[("2021-02", 1)] == 1.0 and shares[("2021-01", 0)] == 1.0
    change = _rows(reports.topic_month_change(tagged, catalog).fillna(-99))
    assert len(change) == 9
    assert (0, "2021-02", 0, 2, -2) in change and (1, "2021-01", 0, -99, -99) in change


def test_cooccurrence(tagged):
    got = _rows(reports.person_cooccurrence(tagged))
    assert got == [("Ann Lee", "Bo Wu", 1), ("Ann Lee", "Pat O'Neil", 1)]


def test_people_sketches(tagged):
    assert sketches.approx_distinct_people(tagged).first().distinct_people == 3.0
    by_month = {r.month: r.distinct_people for r in
                sketches.approx_distinct_people_by_month(tagged).collect()}
    assert by_month == {"2021-01": 2.0, "2021-02": 3.0, "2021-03": 0.0, None: 0.0}
    assert _rows(sketches.frequent_people(tagged, 0.4)) == [("Ann Lee", 4)]


def test_person_topic_affinity_by_hand(tagged, catalog):
    # catalog-topic articles: topic 0 holds crt 0, 1, 3 and topic 1 holds crt 2, 4, 6;
    # crt 5 (topic 9) and crt 7 (null topic) do not count
    got = reports.person_topic_affinity(tagged, catalog, min_articles=2,
                                        min_pair_articles=1).collect()
    assert len(got) == 1
    row = got[0]
    assert (row.name, row.topic_id, row.label) == ("Ann Lee", 0, "topic_0")
    assert (row.person_articles, row.pair_articles) == (3, 2)
    assert row.share == pytest.approx(2 / 3) and row.topic_share == pytest.approx(0.5)
    assert row.lift == pytest.approx(4 / 3)
    assert row.z_score == pytest.approx(0.5 / (0.75 ** 0.5))
    # Bo Wu ties at his overall share (one article in each topic) and is left out;
    # Pat O'Neil has a single article
    assert {r.name for r in reports.person_topic_affinity(tagged, catalog).collect()} == {"Ann Lee", "Pat O'Neil"}
