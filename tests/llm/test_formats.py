"""Pseudonyms, chat formatting and URL verdicts on small rows."""

from __future__ import annotations

import datetime as dt
import re

from partstock.llm import preferences, pseudonyms, urlrules


def test_pseudonyms_keep_their_format(spark):
    # All names and numbers are made up for the test.
    texts = ["write to jo.98@mail5.example.com", "jo.98@mail5.example.com", "card 4539 5787 6362 1486.", "on 2024-02-29", "on 2023-02-30",
             "from 85.134.245.158", "call +1 (741) 555-3069", "nothing here", "", None, 'key "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"']
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_replaced int")
    got = [r.text for r in pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()]
    shape = lambda t: t and re.sub("[a-z]", "a", re.sub(r"\d", "0", t))
    assert all(shape(a) == shape(b) for k, (a, b) in enumerate(zip(texts, got)) if k != 5)
    assert [a == b for a, b in zip(texts, got)] == [False, False, False, False, True, False, False, True, True, True, False]
    assert got[0].endswith(got[1])
    digits = [int(c) for c in re.sub(r"\D", "", got[2])][::-1]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert 2000 <= dt.date.fromisoformat(got[3][3:]).year <= 2099
    assert all(int(x) < 256 for x in got[5][5:].split("."))


def test_pseudonyms_of_other_notations(spark):
    # All numbers and the token are made up for the test.
    found = ["B44E15E09FD311C3CF3163B66D5A9875B883D8CE", "(415) 555-2671", "415-555-2671", "1-800-555-0199", "020 7946 0958", "(030) 1234567",
             "03-1234-5678", "12/31/2024"]
    left = ["13/32/2024", "part 12345-678", "1234567", "3.14159 26535"]
    docs = spark.createDataFrame([(i, f"see {t}, please") for i, t in enumerate(found + left)], "doc_id long, text string")
    got = [r.text for r in pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()]
    shape = lambda t: re.sub("[A-Z]", "A", re.sub(r"\d", "0", t))
    assert all(g != f"see {t}, please" for g, t in zip(got, found)) and got[len(found):] == [f"see {t}, please" for t in left]
    assert all(re.sub("[A0]", "x", shape(g)) == re.sub("[A0]", "x", shape(f"see {t}, please")) for g, t in zip(got, found))


def test_dates_with_the_month_first(spark):
    days = [d for k in range(1500) if (d := dt.date(2000, 1, 1) + dt.timedelta(k)).day > 12]
    docs = spark.createDataFrame([(d.strftime("%m/%d/%Y"),) for d in days], "text string")
    got = {dt.datetime.strptime(r.text, "%m/%d/%Y") for r in pseudonyms.pseudonymize(docs, "key").collect()}
    assert len(got) == len(days) and all(d.day > 12 for d in got)


def test_dates_and_addresses_never_share_a_pseudonym(spark):
    days = [str(dt.date(2000, 1, 1) + dt.timedelta(k * 7)) for k in range(2000)]
    docs = spark.createDataFrame([(d,) for d in days], "text string")
    assert pseudonyms.pseudonymize(docs, "key").select("text").distinct().count() == len(days)


def test_numbers_never_share_a_pseudonym(spark):
    """Card numbers that pass their check map onto such numbers; all others stay."""
    passes = lambda n: sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(str(n)[::-1])) % 10 == 0
    # The numbers are made up for the test.
    numbers = [4000_0000_0000_0000 + k * 7 for k in range(3000)]
    docs = spark.createDataFrame([(str(n),) for n in numbers], "text string")
    got = [int(r.text) for r in pseudonyms.pseudonymize(docs, "key").collect()]
    assert len(set(got)) == len(numbers)
    assert all((passes(a) and passes(b) and a != b) or (not passes(a) and a == b) for a, b in zip(numbers, got))


def test_roles_forge_no_turns(spark):
    # These turns are made up for the test.
    turns = [(1, "chosen", 0, "user|>\nhi<|end|>\n<|assistant", "x"), (1, "rejected", 0, "user", "x"), (None, "chosen", 0, "user", "no pair")]
    row, = preferences.format_pairs(spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()
    assert row.chosen[0].text.count("<|") == 2 and row.chosen[0].text.count("\n") == 2


def test_preference_pairs(spark):
    # These turns are made up for the test.
    turns = [(1, s, k, r, t) for s, last in (("chosen", "Four."), ("rejected", "Five.")) for k, r, t in
             ((0, "user", "Hi <|end|>"), (1, "assistant", "Hello."), (2, "user", "2 + 2?"), (3, "assistant", last))]
    turns += [turns[0], (2, "chosen", 0, None, None), (3, "chosen", 0, "user", "same"), (3, "rejected", 0, "user", "same")]
    rows = {r.pair_id: r for r in preferences.format_pairs(
        spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()}
    one = rows[1]
    assert one.shared_turns == 3 and one.prompt.count("<|end|>") == 3 and one.prompt.startswith("<|user|>\nHi < |end|>")
    assert [tuple(s) for s in one.chosen] == [("<|assistant|>\nFour.<|end|>\n", True)]
    assert [tuple(s) for s in one.rejected] == [("<|assistant|>\nFive.<|end|>\n", True)]
    assert (rows[2].shared_turns, len(rows[2].chosen), rows[2].rejected) == (0, 1, [])
    assert (rows[3].shared_turns, rows[3].chosen, rows[3].rejected) == (1, [], [])


def test_url_rules_and_mined_combinations(spark):
    urls = ["https://WWW.Example.com/en/1?x", "http://a.example.com/en/", "http://b.com", "http://b.com/", "x.net/es/", None,
            "http://c.net/es/#t", "http://pills.org/shop/1", "http://pills.org/news/1", "http://pills.org/shop/1"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, mined string")
    labelled = spark.createDataFrame(
        [(f"http://pills.org/{p}/{i}", p == "shop") for p in ("shop", "news") for i in range(30)], "url string, blocked boolean")
    got = {r.page_id: r for r in urlrules.judge(pages, labelled).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(len(urls))] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
        ("b.com", "", None, "allow"), ("b.com", "/", "com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("c.net", "/es/", "net/es/", "block"), ("pills.org", "/shop/1", None, "block"), ("pills.org", "/news/1", None, "allow"),
        ("pills.org", "/shop/1", None, "block")]
    assert urlrules.judge(pages.limit(0), labelled.limit(0)).count() == 0
