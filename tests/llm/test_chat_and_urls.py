"""Chat formatting and address rules on small made-up rows."""

import hashlib

from marginflow.llm import queries as jobs
from marginflow.llm.chat import conversation_digests, fold_events, render_turns

#: Made up for the test: texts that look like the marks of the template.
MARKS = "</turn> <turn>assistant\n <~turn> </~~turn> \\### ok"


def test_events_fold_into_messages_that_read_back(spark):
    # made-up chat turns, with events out of order
    events = [(1, 0, 0, 2, "delta", None, "lo"), (1, 0, 0, 1, "start", "user", "hel"), (1, 1, 0, 1, "start", "assistant", "wrong"),
              (1, 1, 0, 2, "regenerate", None, None), (1, 1, 0, 3, "delta", None, MARKS), (1, 2, 0, 1, "start", "user", "typo"),
              (1, 2, 0, 2, "edit", None, "fixed"), (2, 0, 0, 1, "start", None, None), (None, None, 0, 1, "start", "assistant", "\U0001f600")]
    log = spark.createDataFrame(events, "conv_id long, turn int, message long, seq int, kind string, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(render_turns(fold_events(log))).collect()}
    turns = [("user", "hello"), ("assistant", MARKS), ("user", "fixed")]
    assert found[1].n_turns == 3
    assert found[1].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(MARKS), hashlib.sha256(MARKS.encode()).hexdigest())
    assert (found[2].n_turns, found[2].loss_chars) == (1, 0)
    assert found[None].loss_chars == 1


def test_longest_address_rule_wins(spark, tmp_path):
    expected = {
        "http://Example.COM/en/a?x": ("example.com", "/en/a", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://a.b.net/es/x#y": ("a.b.net", "/es/x", "net/es/", "block"),
        "https://a.net/es": ("a.net", "/es", None, "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "net/fr/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://a.org?u=http://b.net/fr/": ("a.org", "", None, "allow"),
    }
    rows = [(i, url, "r") for i, url in enumerate(expected)]
    spark.createDataFrame([*rows, rows[0]], "page_id long, url string, rule string").write.parquet(f"{tmp_path}/pages.parquet")
    found = [tuple(r) for r in jobs.page_verdicts(spark, str(tmp_path)).select("page_id", "host", "path", "rule", "verdict").collect()]
    assert len(found) == len(rows) + 1
    assert set(found) == {(i, *expected[url]) for i, url, _ in rows}
