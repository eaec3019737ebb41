"""The corpus operators against brute-force versions, exact round trips and
held-out accuracy.  All texts, names and numbers here are made up for the tests;
markup inside chat turns is there on purpose."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from reelcat.llm import (bpe, chat, components, decontamination, fingerprints, language, near_duplicates, page_text,
                         personal_data, repeats, sharding, tables)

SCHEMA = "doc_id long, text string, lang string, size string, anchor string"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "rt", "la", "vo", "xi", "pe", "dum")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def made_texts() -> list[tuple]:
    """Random texts with copies, edited copies, shared passages, NULL, empty, long
    and repeated rows; two columns have names that the operators use."""
    rng = random.Random(5)
    shared = sentence(rng, 40)
    texts = [sentence(rng, rng.randrange(1, 120)) for _ in range(60)]
    for i in range(0, 60, 3):
        words = texts[i].split()
        words[len(words) // 2] = "edited"
        texts += [texts[i], " ".join(words), f"{sentence(rng, 9)} {shared} {sentence(rng, 7)}"]
    texts += [None, "", " \n", "é" * 300, "ab" * 400, "one two", "one two", sentence(rng, 6000)]
    rows = [(i, t, "xx", "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[-1], (None, shared, None, None, None), (7, shared, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_texts(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))


def shingles(text: str | None, k: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_near_duplicate_groups_are_those_of_all_pairs(docs):
    sets = collections.defaultdict(list)
    for doc_id, text, *_ in made_texts():
        if doc_id is not None:
            sets[doc_id].append(shingles(text, 5))
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] > group[b] and any(x and y and 100 * len(x & y) >= 80 * len(x | y) for x in sets[a] for y in sets[b]):
                    group[a], changed = group[b], True
    found = near_duplicates.find_groups(docs).collect()
    assert len(found) == len(made_texts())
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)


def test_one_row_of_each_group_stays_if_ids_repeat(spark):
    one, two, three = (sentence(random.Random(i), 30) for i in range(3))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, one), (None, ""), (None, "")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert in_order(kept) == in_order([(1, one), (2, two), (3, three), (None, ""), (None, "")])


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = in_order(near_duplicates.find_groups(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 40)
    assert in_order(near_duplicates.find_groups(docs).collect()) == whole


def test_large_buckets_are_compared_in_blocks(docs, monkeypatch):
    whole = in_order(near_duplicates.find_groups(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 2)
    assert in_order(near_duplicates.find_groups(docs).collect()) == whole


def test_a_shared_template_ties_no_documents_together(spark):
    """Texts of a common template and words of their own, and near-copies of two of them."""
    template = sentence(random.Random(0), 160)
    rows = [(i, f"{template} {' '.join(f'w{i}x{k}' for k in range(120))}") for i in range(2000)]
    rows += [(5000, rows[7][1] + " end"), (5001, rows[8][1] + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    signed = near_duplicates.sign(docs, 5).where("n_shingles > 0")
    assert {(min(r), max(r)) for r in near_duplicates.find_candidates(signed).collect()} == {(7, 5000), (8, 5001)}
    assert {(r.doc_id, r.component_id) for r in near_duplicates.find_groups(docs).collect() if not r.kept} == {(5000, 7), (5001, 8)}


def test_a_full_cache_forgets_its_oldest_entries():
    cache = {i: i for i in range(10)}
    tables.forget_oldest(cache)
    assert list(cache) == [5, 6, 7, 8, 9]


def test_small_tables_have_few_rows_and_bytes(spark):
    table = spark.createDataFrame([(1, "a" * 500), (2, None), (None, None)], "n long, text string")
    assert tables.small_enough(table, 3, 1_000)
    assert not tables.small_enough(table, 2, 1_000)
    assert not tables.small_enough(table, 3, 400)
    assert tables.small_enough(table.where("n > 2"), 0, 0)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_short_items_need_a_share_of_the_document(spark):
    rng = random.Random(6)
    item = sentence(rng, 12)
    texts = [f"{sentence(rng, 20)} the answer {sentence(rng, 5)}", "So: the answer", f"{sentence(rng, 30)} {item}", sentence(rng, 9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([("a", "The answer"), ("b", item)], "item_id string, text string")
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()) == [0, 3]


@pytest.mark.parametrize("small", [True, False])
def test_contamination_marks_every_word_of_every_window(spark, docs, monkeypatch, small):
    monkeypatch.setattr(tables, "small_enough", lambda *_: small)
    by_id = {r[0]: r[1] for r in made_texts()}
    items = [(1, by_id[62]), (2, "Lort, one TWO"), (3, "two"), (4, None), (5, "..."), (1, by_id[2])]
    table = spark.createDataFrame(items, "item_id long, text string")

    def words(text):
        low = (text or "").translate({c: c + 32 for c in range(65, 91)})
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    windows = {tuple(words(t)[i:i + 10]): str(n) for n, t in items for i in range(max(1, len(words(t)) - 9)) if words(t)}
    want = []
    for doc_id, text, *_ in made_texts():
        have, hit, ids = words(text), set(), set()
        for i in range(len(have)):
            for n in {len(w) for w in windows}:
                if item := windows.get(tuple(have[i:i + n])) if i + n <= len(have) else None:
                    hit |= set(range(i, i + n))
                    ids.add(item)
        want.append((doc_id, len(have), len(hit), sorted(ids)))
    found = decontamination.mark_contaminated(docs, table).select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert in_order(found) == in_order(want)
    assert decontamination.drop_contaminated(docs, table).count() == sum(not w[2] for w in want)


@pytest.mark.parametrize("crowd", [5_000, 1])
def test_repeated_bytes_are_those_of_a_scan_in_order(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = [r[:2] for r in made_texts()[:-4]]
    seen, want = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone |= set(range(i, i + 100))
            seen.add(data[i:i + 100])
        runs = sum(i - 1 not in gone for i in gone)
        want.append((doc_id, len(data), len(gone), runs, bytes(c for i, c in enumerate(data) if i not in gone)))
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    assert in_order((*r[:4], bytes(r[4])) for r in found) == want


def test_maximal_repeats_hold_all_occurrences():
    shared = bytes(range(65, 91)) * 2
    _, starts, _, sizes, first, last = repeats.maximal_repeats([b"1" + shared + b"2", b"3" + shared + b"4", b"55" + shared], 40)
    full = [i for i, n in enumerate(sizes) if n == len(shared)]
    assert [sorted(starts[first[i]:last[i] + 1].tolist()) for i in full] == [[1, 1, 2]]


def test_shards_are_even_and_slots_gapless(docs):
    rows = sharding.shard_documents(docs, 3).collect()
    by_shard = collections.defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    totals = [sum(r["size"] for r in s) for s in by_shard.values()]
    assert len(rows) == len(made_texts()) and sorted(by_shard) == [0, 1, 2]
    assert max(totals) - min(totals) <= max(r["size"] for r in rows)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in by_shard.values())


@pytest.mark.parametrize("length, together", [(0, True), (40, False)])
def test_a_frequent_text_is_spread_over_tasks(spark, monkeypatch, length, together):
    """Many copies of a text, few or many bytes in all, among texts of their own."""
    monkeypatch.setattr(sharding, "TASK_ROWS", 100)
    texts = ["x" * length] * 1500 + [sentence(random.Random(i), 600) * 6 for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    sizes = []
    real = sharding.materialize
    monkeypatch.setattr(sharding, "materialize", lambda df: sizes.append(
        [len(part) for part in df.select(df.columns[0]).rdd.glom().collect()]) or real(df))
    with_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that its joined partitions don't hide how rows are dealt
    try:
        found = sharding.shard_documents(docs, 4).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", with_aqe)
    assert max(sizes[-1]) < 700  # of 1,800 rows in 8 partitions
    assert sorted(r.doc_id for r in found) == list(range(1800))
    total = sum(r.size for r in found)
    for shard in range(4):
        rows = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert abs(sum(r.size for r in rows) - total / 4) <= total / 100 + max(r.size for r in found)
    if together:  # they are less than a hundredth of a shard
        assert 1500 * (length + 8) * 400 <= total and len({r.shard for r in found if r.doc_id < 1500}) == 1


def test_chat_turns_come_back_exactly(spark):
    rng = random.Random(2)
    parts = ["### User:", "### Assistant:", "</turn>", "\\", "\n", " ", "word", "### x"]
    for _ in range(3000):
        role, text = rng.choice(["user", "assistant", "", "User", "a b"]), "".join(rng.choices(parts, k=rng.randrange(8)))
        assert [t[:2] for t in chat.read_turns(chat.write_turn(role, text) * 2)] == [(role, text)] * 2
    rows = [(1, 1, "assistant", "</turn>"), (1, 0, "user", None), (None, None, None, "x"), (2, 0, "assistant", "é")]
    found = chat.digest_conversations(chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))
    got = {r.conv_id: r for r in found.collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].loss_chars, got[None].loss_chars) == (2, 7, 1, 0)
    assert got[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\n</turn>\n").hexdigest()


def test_page_text_drops_what_a_site_repeats():
    page = ("<html><body><header>Site</header><div class='cookie-notice'>We use cookies</div><article><header><h2>A &amp; b</h2>"
            "</header><p>One <i>two</i>\n three<p>Four<section id=comments>No</section></article><aside>x</aside><form>y</form>")
    assert page_text.text_of(page, frozenset()) == "A & b\n\nOne two three\n\nFour"


@pytest.mark.parametrize("page", [
    "<body><nav><a>Menu</a></nav><div class=content-sidebar-wrap><main><p>{}</main><div class=sidebar>Other</div></div>",
    "<body class=x><div class='layout has-sidebar'><article><p>{}</article><aside>Other</aside></div><footer>End</footer>",
    "<body><form action=/><div class=menu><a>Menu</a></div><div class=story><p>{}</div><input><button>Go</button></form>",
    "<body><div class=has-header><article><p>{}</article><div class=related><article>Other</article></div></div>"])
def test_elements_around_the_article_are_not_cut(page):
    assert page_text.text_of(page.format("One two three four five"), frozenset()) == "One two three four five"


@pytest.mark.parametrize("page, text", [
    ("<main><h1>Title</h1><article><p>One two three</article></main><p>End", "Title|One two three"),
    ("<main><div class=story>One two three four</div><article class=card>Five</article></main>", "One two three four|Five"),
    ("<body><div class=story>One two three four</div><article class=card>Five</article>", "One two three four|Five"),
    ("<body><p>End</p><article>One two three four</article>", "One two three four"),
    ("<body><div class=ad>Longer than the article is</div><article>One two three four</article>", "One two three four")])
def test_an_article_element_displaces_no_longer_text(page, text):
    assert page_text.text_of(page, frozenset()).split("\n\n") == text.split("|")


@pytest.mark.parametrize("unit", ["<p class='a>text ", '<a href="x>', "<font>deep ", "<a <a ", "<div id= ", "<!-- <p>", "</p", "<textarea>x"])
def test_long_malformed_pages_take_time_in_proportion(unit):
    start = time.process_time()
    pieces, styles = page_text.read_page("<p>First.</p>" + unit * (500_000 // len(unit)))
    page_text.looks_of(pieces, styles)
    assert pieces[0][2] == "First." and time.process_time() - start < 20


def test_stray_quotes_end_with_their_tag():
    page = """<body><p title="it's"b">One</p><p class=a"b>Two</p><p data-x = 'a > b'>Three</p></body>"""
    assert page_text.text_of(page, frozenset()) == "One\n\nTwo\n\nThree"


def test_site_tree_finds_boilerplate_without_names(spark):
    rng = random.Random(1)
    pages = [(i, "http://a.example/x", f"<body><div class=q>Always the same</div><div class=z>{sentence(rng, 20)}</div>") for i in range(12)]
    pages += [(99, None, None), (98, "http://b.example", "")]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: re.search("z>(.*?)<", h)[1] if h else "" for i, _, h in pages}


def test_what_a_site_repeats_is_cut_only_where_it_is_repeated(spark):
    rng = random.Random(2)
    page = "<body><div class=q>Always the same</div><article><h1>{}</h1><p>{}</article>"
    story = sentence(rng, 200).split()
    copies = [" ".join([*story[:i], "edited", *story[i + 1:]]) for i in range(0, 200, 4)]
    others = [(sentence(rng, 5), sentence(rng, 60)) for _ in range(18)]
    sites = {"copies": [("One headline", c) for c in copies] + others[:9],
             "stubs": [(f"Stub {sentence(rng, 4)}", "Nothing is here yet") for _ in range(60)] + others[9:]}
    rows = [(i, f"http://{site}.example/x", page.format(*t)) for site, texts in sites.items() for i, t in enumerate(texts)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    got = {(r.url.split("/")[2].split(".")[0], r.page_id): r.text for r in found}
    whole = {(site, i): "\n\n".join(t) for site, texts in sites.items() for i, t in enumerate(texts) if not t[0].startswith("Stub")}
    assert {k: got[k] for k in whole} == whole


def test_languages_are_told_apart(spark, medium):
    rows = spark.read.parquet(f"{medium}/documents.parquet")
    models = language.fit(rows.where(~language.is_held_out()))
    found = language.identify(rows.where(language.is_held_out()), models, ["lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.93 * len(found)
    assert language.identify_text(None, tuple(models.items())) == language.identify_text("1 + 1", tuple(models.items())) == ("und", 0.0)


def test_tokens_are_those_of_the_split_pattern():
    tiktoken = pytest.importorskip("tiktoken")
    words = bpe.Vocabulary.load(bpe.default_vocabulary())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=words.ranks, special_tokens={})
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab's'tred vlm  \n\t.!1²é中", k=rng.randrange(25))) for _ in range(5000)] + ["x" * 9000, ""]
    assert words.encode(texts) == [b"".join(i.to_bytes(4, "little") for i in other.encode_ordinary(t)) for t in texts]


def test_tokens_decode_to_the_text(docs):
    rows = bpe.encode_documents(docs, bpe.default_vocabulary()).select("doc_id", "decoded_sha256").collect()
    assert in_order(rows) == in_order((r[0], hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in made_texts())


def test_sketches_estimate_likeness(spark):
    rng = random.Random(8)
    a = sentence(rng, 900)
    row = spark.createDataFrame([(a, a[:len(a) * 3 // 4], None)], "a string, b string, c string").select(
        *(fingerprints.sketch(F.col(c)).alias(c) for c in "abc")).select(
        fingerprints.resemblance(F.col("a"), F.col("b")), fingerprints.containment(F.col("b"), F.col("a")),
        fingerprints.distinct_shingles(F.col("a")), fingerprints.resemblance(F.col("a"), F.col("c")), F.size("c")).first()
    assert row[0] == pytest.approx(0.75, abs=0.15) and row[1] > 0.85 and row[2] == pytest.approx(896, rel=0.25)
    assert row[3] == 0 and row[4] == 0


def test_base_spans_are_those_of_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
                "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in found.split(".")),
                "card": 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(6)
    for _ in range(5000):
        text = "".join(rng.choices("a@.-+ 0123 4()%é", k=rng.randrange(60)))
        want = sorted(((k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])),
                      key=lambda s: (s[1], list(patterns).index(s[0])))
        assert [s for s in personal_data.find_spans(text) if s[0] in patterns] == want


@pytest.mark.parametrize("text", [
    "The account balance of the company rose in 2019", "The secret: patience and time", "Das Konto wurde 2001 eröffnet",
    "Account 2019-2020 and account: 2020-05-17", "On this account 15 000 000 people left", "Token: of_appreciation",
    "iban DE89 3704 0044 0532 0130 01", "compte 12", ""])
def test_ordinary_words_are_left_alone(text):
    assert personal_data.redact(text) == text


@pytest.mark.parametrize("text, kept", [
    ("IBAN: GB82 WEST 1234 5698 7654 32 or cash", "IBAN: [ACCOUNT] or cash"), ("Konto DE89370400440532013000.", "Konto [ACCOUNT]."),
    ("account no. 1234-5678-90, open", "account no. [ACCOUNT], open"), ("SSN 123456789", "SSN [ACCOUNT]"),
    ("passport: C01234567!", "passport: [ACCOUNT]!"), ("password=k3ep0ut77.", "password=[SECRET]."),
    ('api_key = "0123abcd4567" ok', 'api_key = "[SECRET]" ok')])
def test_accounts_and_secrets_are_found(text, kept):
    """The numbers and secrets are made up."""
    assert personal_data.redact(text) == kept


@pytest.mark.parametrize("unit", ["account is ", "secret_", "iban GB82 ", "token=", "account: 1 ", "password: a", "konto 12 34 56 "])
def test_long_texts_take_time_in_proportion(unit):
    start = time.process_time()
    personal_data.find_spans(unit * (1_000_000 // len(unit)))
    assert time.process_time() - start < 5


def test_redaction_keeps_all_columns(docs):
    odd = docs.withColumn("text", F.when(F.col("doc_id") == 1, "to ann@mail.example now").otherwise(F.col("text")))
    rows = personal_data.redact_documents(odd)
    assert rows.columns == docs.columns and rows.count() == docs.count()
    assert rows.where("doc_id = 1").first().text == "to [EMAIL] now"


def test_empty_tables(spark, nothing):
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (near_duplicates.find_groups(nothing), decontamination.mark_contaminated(nothing, items),
                  repeats.remove_repeats(nothing), sharding.shard_documents(nothing), personal_data.report_spans(nothing),
                  language.keep_identified(nothing, nothing), bpe.encode_documents(nothing, bpe.default_vocabulary())):
        assert found.count() == 0


def test_filters_keep_columns_named_like_their_own(spark):
    rng = random.Random(8)
    rows = [(i, (f"{sentence(rng, 30)}" if i % 2 else " ".join(rng.choice(["der", "und", "nicht", "wird", "haus"]) for _ in range(30))),
             "ka" if i % 2 else "de", f"l{i}", f"s{i}", i, -i) for i in range(40)]
    rows += [(90, None, None, "l", "s", 1, 1), (91, "12 34", None, "l", "s", 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score string, hit_id long, hit_key long")
    kept = language.keep_identified(docs, docs)
    assert kept.schema == docs.schema and sorted(map(tuple, kept.collect())) == rows[:40]
    items = spark.createDataFrame([("x", " ".join(rows[1][1].split()[4:20]))], "item_id string, text string")
    clean = decontamination.drop_contaminated(docs.where("doc_id < 40"), items)
    assert sorted(map(tuple, clean.collect())) == rows[:1] + rows[2:40]
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns
