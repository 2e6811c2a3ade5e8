"""Conversation repair, the prefix trie and the URL filter, on turns and addresses made up for these tests."""

import hashlib
import itertools
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from shelfwise.llm import conversation_repair, prefix_trie, url_filter
from shelfwise.llm.digests import EMPTY_SHA256, joined_sha256

TURNS = "conv_id long, turn long, role string, text string, rank string, conversation int, path string"


def turns_frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", 7, "clash") for r in rows], TURNS)


def _every_edit(roles, faults):
    """The best edits of a short conversation, by trying all edit strings in order of cost."""
    best = None
    for steps in itertools.product(["", "I", "II"], repeat=len(roles) + 1):
        for letters in itertools.product("DKR", repeat=len(roles)):
            out, cost = [], 5 * sum(map(len, steps))
            audit = "".join(s + c for s, c in zip(steps, letters)) + steps[-1]
            if best and cost > best[0]:
                continue
            marks = iter(zip(roles, faults))
            for letter in audit:
                if letter == "I":
                    out.append("?")
                    continue
                role, fault = next(marks)
                if letter == "D":
                    cost += 2
                    continue
                cost += (letter == "R") + 5 * (fault == "t") + 1000 * (fault in "bd")
                out.append(role if letter == "K" else "?")
            pattern = ["s" if i == 0 and out[0] == "s" else None for i in range(len(out))]
            rest = out[1:] if pattern[:1] == ["s"] else out
            fine = len(rest) % 2 == 0 and all(r in ("?", "ua"[i % 2]) for i, r in enumerate(rest)) and (rest or not out)
            if fine and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_cheapest_edits_match_every_edit_string():
    rng = np.random.default_rng(4)
    for _ in range(120):
        n = int(rng.integers(0, 5))
        roles = "".join(rng.choice(list("suua-"), n))
        faults = "".join(rng.choice(list("---tbd"), n))
        assert conversation_repair.cheapest_edits(roles, faults) == _every_edit(roles, faults), (roles, faults)


def test_long_runs_are_crossed_by_powers():
    cost, audit = conversation_repair.cheapest_edits("s" + "u" * 5001, "-" * 5002)
    assert (cost, audit.count("R"), audit.count("D"), len(audit)) == (2502, 2500, 1, 5002)
    assert conversation_repair.cheapest_edits("ua" * 20_000, "-" * 40_000) == (0, "K" * 40_000)


def test_repair_of_odd_conversations(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SLICE_TURNS", 3)
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 4, "user", "Hi?"), (1, 5, "assistant", "Hello! \n"),
        (2, None, None, None), (3, 7, "user", "Why."), (3, 7, "user", "Why."), (None, 1, "user", "Lost."),
        (4, 1, "user", "x" * 300_000), (4, 2, "assistant", "Long."),
    ] + [(5, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(20)]
    ids = spark.createDataFrame([(i,) for i in (1, 2, 9, 9, None)], "conv_id long")
    report, turns = conversation_repair.repair_conversations(turns_frame(spark, rows), ids)
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert len(got) == report.count() == 7
    assert got[1] == (2, 0, 1, 0, 1, 2, "KKDK")
    assert got[2] == (0, 1, 0, 0, 0, 2, "D") and got[9] == (0, 0, 0, 0, 0, 0, "")
    assert got[3] == (0, 0, 1, 0, 1, 4, "DD") and got[None][-1] == "D"
    assert got[4][-2:] == (4, "DD") and got[5] == (0, 0, 0, 0, 0, 0, "K" * 20)
    said = {}
    for r in turns.orderBy("position").collect():
        said.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert said == {
        1: [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello! \n")],
        5: [(role, text) for _, _, role, text in rows[10:]],
    }
    empty = conversation_repair.repair_conversations(turns_frame(spark, []))
    assert empty.report.count() == empty.turns.count() == 0


def test_inserted_turns_take_the_missing_role(spark):
    rows = [(1, i, r, f"Point {i}.") for i, r in enumerate(["system", "user", "assistant", "user", "assistant", "user"])]
    report, turns = conversation_repair.repair_conversations(turns_frame(spark, rows))
    assert report.first()["audit"] == "KKKKKD"
    assert [r["position"] for r in turns.orderBy("position").collect()] == [1, 2, 3, 4, 5]
    audits = pd.DataFrame({"conversation": ["=1"], "roles": ["su"], "audit": ["KKI"]})
    frame = next(conversation_repair._edit_rows(iter([audits])))
    assert frame["role"].tolist() == [None, None, "assistant"] and frame["rank"].tolist() == [1, 2, -3]


def test_digest_of_joined_pieces(spark):
    rows = [(k, i, f"{k}{i}" * (i % 4)) for k in "abc" for i in range(40)]
    frame = spark.createDataFrame(rows, "k string, i int, t string").repartition(7)
    got = dict(joined_sha256(frame, "k", "i", "t", ";").collect())
    for k in "abc":
        assert got[k] == hashlib.sha256(";".join(t for name, _, t in rows if name == k).encode()).hexdigest()
    assert joined_sha256(frame.limit(0), "k", "i", "t", ";").count() == 0


@pytest.mark.parametrize("task_turns", [prefix_trie.TASK_TURNS, 12, 0])
def test_trie_matches_all_prefixes(spark, monkeypatch, task_turns):
    monkeypatch.setattr(prefix_trie, "TASK_TURNS", task_turns)
    rng = np.random.default_rng(6)
    rows, talks = [], {}
    for conv in range(60):
        talk = [("user" if i % 2 == 0 else None, rng.choice(["", "a", "é", None])) for i in range(rng.integers(1, 6))]
        talks[conv] = tuple((r or "", t or "") for r, t in talk)
        rows += [(conv, None if i == 0 else i, *turn) for i, turn in enumerate(talk)]
    talks[77] = ()
    talks[80] = tuple(("user", str(i % 7)) for i in range(9))
    rows += [(80, i, *turn) for i, turn in enumerate(talks[80])]
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    trie = prefix_trie.build_trie(turns_frame(spark, rows), ids)
    members = {}
    for conv, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(talk[:d], []).append(conv)
    got = prefix_trie.ending_digests(trie).collect()
    assert len(got) == len(members) and trie.ends.count() == len(talks)
    expected = sorted(
        (min(m), len(p), len(m), -1 if not p else min(members[p[:-1]]), sum(len(q) == len(p) + 1 and q[:-1] == p for q in members))
        for p, m in members.items()
    )
    assert expected == sorted(
        (r["conv_id"], r["depth"], r["n_convs"], -1 if r["parent_conv_id"] is None else r["parent_conv_id"], r["n_children"])
        for r in got
    )
    root = next(r for r in got if r["depth"] == 0)
    assert root["ends_sha256"] == hashlib.sha256(b"77").hexdigest()
    assert root["n_leaves"] == sum(r["n_children"] == 0 for r in got)
    assert root["saved_tokens"] == sum((len(m) - 1) * len(p[-1][1].encode()) for p, m in members.items() if p)


def test_trie_of_no_conversations(spark):
    trie = prefix_trie.build_trie(turns_frame(spark, []))
    assert prefix_trie.ending_digests(trie).count() == trie.ends.count() == 0
    one = prefix_trie.ending_digests(prefix_trie.build_trie(turns_frame(spark, [(3, 1, "user", "Hi.")]))).collect()
    assert {r["depth"]: r["ends_sha256"] == EMPTY_SHA256 for r in one} == {0: True, 1: False}


RULES = [("allow", "com", "/"), ("block", "bad.com", "/"), ("block", "org", "/ads/"), ("allow", "www.bad.com", "/ok")]


def judge(spark, urls, links, rules=RULES):
    rows = spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)], "id int, url string, rule string, suffix int")
    rules = spark.createDataFrame(rules, "verdict string, host string, path string")
    got = url_filter.judge_urls(rows, rules, spark.createDataFrame(links, "url string, target string")).collect()
    assert len(got) == len(urls)
    return [(r["host"], r["path"], r["rule"], r["verdict"]) for r in sorted(got, key=lambda r: r["id"])]


def test_rules_fit_hosts_and_paths(spark):
    urls = ["http://BAD.com/x?y#z", "https://www.bad.com/okay", "http://notbad.com/", "http://com", None, "mailto:x", "http://com", "x://a.org/ads/É"]
    assert judge(spark, urls, []) == [
        ("bad.com", "/x", "bad.com/", "block"), ("www.bad.com", "/okay", "www.bad.com/ok", "allow"),
        ("notbad.com", "/", "com/", "allow"), ("com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("com", "", None, "allow"), ("a.org", "/ads/É", "org/ads/", "block"),
    ]
    assert judge(spark, urls[:1], [], [])[0][-1] == "allow" and judge(spark, [], []) == []


def test_blocks_follow_redirects_unless_allowed(spark):
    chain = [f"http://n{i}.net/" for i in range(300)]
    links = list(zip(chain, chain[1:])) + [(chain[-1], "http://bad.com/"), ("http://bad.com/", chain[7]), (None, chain[3])]
    hub = [(f"http://s{i}.info/", "http://hub.info/") for i in range(500)] + [("http://hub.info/", "http://a.org/ads/")]
    fine = [("http://good.net/", "http://bad.com/"), ("http://pair.net/", "http://ok.net/"), ("http://ok.net/", "http://b.org/ads/")]
    got = judge(spark, chain + [u for u, _ in hub], links + hub)
    assert {g[3] for g in got} == {"block"} and {g[2] for g in got} == {None}
    rules = RULES + [("allow", "ok.net", "/")]
    got = judge(spark, ["http://pair.net/", "http://b.org/ads/", "http://good.net/"], fine, rules)
    assert [g[3] for g in got] == ["allow", "block", "block"]


def test_components_match_a_search(spark):
    rng = np.random.default_rng(9)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 400, (260, 2))]
    low = list(range(400))
    for _ in range(400):
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    got = url_filter.link_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == {i: low[i] for p in pairs if p[0] != p[1] for i in p}
    assert len(got) == len({r["id"] for r in got})


def test_links_that_pages_declare(spark):
    pages = [
        ("http://a.net/x/y", '<LINK href="/c" rel="canonical">'), ("http://a.net/x/y", "<link rel=stylesheet href=/s>"),
        ("https://a.net/x/y?q", "<meta http-equiv='refresh' content='0; URL=z.html'>"), (None, "<link rel=canonical href=/c>"),
        ("http://a.net", "<link rel=canonical href=//b.net/c>"), ("http://a.net/", "<link rel='canonical' href='http://c.net/'>"), ("http://a.net/", None),
    ]
    frame = spark.createDataFrame(pages, "url string, html string")
    assert {r["target"] for r in url_filter.declared_links(frame).collect()} == {
        "http://a.net/c", "https://a.net/x/z.html", "http://b.net/c", "http://c.net/",
    }
    urls = ["http://www.a.net/b/index.html?utm_source=x&id=3&ref=y#top", "https://a.net/b?id=3", "http://a.net/?xref=1", None, "no url"]
    spelled = {r["url"]: r["target"] for r in url_filter.spelling_links(spark.createDataFrame([Row(url=u) for u in urls])).collect()}
    assert spelled == {urls[0]: urls[1], urls[2]: "https://a.net?xref=1"}
