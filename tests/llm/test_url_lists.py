import random
from datetime import date, datetime, timedelta

from recibo.llm import url_lists

ENTRIES = [
    ("example.org", "block", "2024-01-10"), ("example.org", "lift", "2024-03-01"), ("a.example.org", "allow", "2024-02-01"),
    ("a.example.org/x", "block", "2024-02-15"), ("Example.NET", "allow", "2024-01-01"), ("example.net", "BLOCK", "2024-01-01"),
    (None, "block", "2024-01-01"), ("b.org", None, "2024-01-01"), ("b.org", "block", None),
]


def judge(spark, captures):
    entries = spark.createDataFrame(ENTRIES, "pattern string, action string, day string").selectExpr("pattern", "action", "date(day) listed_on")
    rows = spark.createDataFrame(captures, "page_id long, url string, t string").selectExpr("page_id", "url", "timestamp(t) fetched_at", "'x' pattern", "1 id")
    return {r["page_id"]: (r["verdict"], r["pattern"], r["captures"]) for r in url_lists.judge_captures(rows, entries).collect()}


def test_verdict_as_of_fetch_time(spark):
    got = judge(spark, [
        (1, "https://www.example.org/", "2024-01-09 23:59:59"), (2, "https://www.example.org:80/", "2024-01-10 00:00:00"),
        (3, "http://u@a.example.org/y?z=/x", "2024-02-20 00:00:00"), (4, "http://A.example.org/x/1#top", "2024-02-20 00:00:00"),
        (5, "http://example.org", "2024-03-01 00:00:00"), (6, "http://example.net/", "2024-05-01 00:00:00"),
        (7, "http://notexample.org/", "2024-02-01 00:00:00"), (8, None, "2024-02-01 00:00:00"), (9, "mailto:x", "2024-02-01 00:00:00"),
        (10, "http://b.org/", "2024-02-01 00:00:00"), (11, "http://example.net/", None), (12, "http://example.net", "2024-05-01 00:00:00"),
        (12, "http://example.net", "2024-05-01 00:00:00"),
    ])
    none = ("unlisted", None, 1)
    assert got == {
        1: none, 2: ("block", "example.org", 1), 3: ("allow", "a.example.org", 1), 4: ("block", "a.example.org/x", 1), 5: none,
        6: ("block", "example.net", 1), 7: none, 8: none, 9: none, 10: none, 11: none, 12: ("block", "example.net", 2),
    }


def test_empty_tables(spark):
    assert judge(spark, []) == {}
    captures = spark.createDataFrame([(1, "http://a.org/", datetime(2024, 1, 1))], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "pattern string, action string, listed_on date")
    assert [r["verdict"] for r in url_lists.judge_captures(captures, entries).collect()] == ["unlisted"]


def test_equals_looking_up_every_capture(spark):
    rng = random.Random(8)
    hosts = ["a.org", "b.a.org", "c.b.a.org", "d.net", "org"]
    patterns = hosts + [f"{h}/{p}" for h in hosts for p in ("x", "x/y", "z")]
    day = lambda: date(2024, 1, 1) + timedelta(days=rng.randrange(60))
    entries = [(rng.choice(patterns), rng.choice(url_lists.ACTIONS), day()) for _ in range(150)]
    captures = [(i, f"http://{rng.choice(hosts)}/{rng.choice(['', 'x', 'x/y', 'x/y/q', 'z'])}", datetime.combine(day(), datetime.min.time())) for i in range(400)]

    def verdict(url, when):
        host, _, path = url.removeprefix("http://").partition("/")
        parts = path.split("/") if path else []
        covering = [host.split(".", i)[i] for i in range(host.count(".") + 1)] + ["/".join([host, *parts[: i + 1]]) for i in range(len(parts))]
        for pattern in sorted(covering, key=len, reverse=True):
            told = [(d, url_lists.ACTIONS.index(a)) for p, a, d in entries if p == pattern and d <= when.date()]
            if told and max(told)[1]:
                return url_lists.ACTIONS[max(told)[1]], pattern
        return "unlisted", None

    found = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"), spark.createDataFrame(entries, "pattern string, action string, listed_on date")
    )
    assert {r["page_id"]: (r["verdict"], r["pattern"]) for r in found.collect()} == {i: verdict(u, t) for i, u, t in captures}
