"""Each operation on small tables with odd rows, against a plain version of its rule."""
import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter
from itertools import combinations

import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recontab.llm import (
    backoff_lm,
    batches,
    byte_bpe,
    decontamination,
    fingerprints,
    language_id,
    main_text,
    similarity_join,
    token_counts,
    token_files,
    url_filter,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id bigint, text string, component_id string, n_tokens string, row string"  # names that outputs have too


def _path(name):
    return os.path.join(TOKENIZERS, name)


def _made_up_texts():
    """Texts made up for the tests: prose, near copies, repeats and odd rows."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdeéß", k=rnd.randint(1, 7))) for _ in range(300)]
    prose = [" ".join(rnd.choices(words, k=rnd.randint(1, 120))) for _ in range(40)]
    long = " ".join(rnd.choices(words, k=3000))
    base = rnd.choices(words, k=100)
    copies = []
    for k in range(12):
        changed = list(base)
        for at in rnd.sample(range(100), k % 4):
            changed[at] = f"new{k}"
        copies.append("  ".join(changed) + ".\nEnd, of it!")
    odd = [None, "", " ", "\n\n", "a", "A b", "one two three four", "don't  STOP 12.5!\t\n x", "日本語 text 😀 é́", "x" * 5000, long, long]
    return prose + copies + odd + prose[:3]


@pytest.fixture(scope="module")
def docs(spark):
    texts = _made_up_texts()
    rows = [(k * 3, t, "c", "t", "r") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4], (None, "no id here", "c", "t", "r")], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _rows(df):
    return [(r["doc_id"], r["text"] or "") for r in df.collect()]


def test_byte_bpe_agrees_with_tiktoken_and_decodes(docs, empty):
    ranks = byte_bpe.read_ranks(_path("byte_bpe_50k.tiktoken"))
    other = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = Counter()
    for key, text in _rows(docs):
        ids = other.encode_ordinary(text)
        want[key, len(ids), hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest(),
             hashlib.sha256(text.encode()).hexdigest()] += 1
    got = byte_bpe.round_trip_digests(docs, _path("byte_bpe_50k.tiktoken"))
    assert Counter(map(tuple, got.collect())) == want
    assert byte_bpe.round_trip_digests(empty, _path("byte_bpe_50k.tiktoken")).isEmpty()


def test_token_counts_agree_with_sentencepiece_at_every_prefix(docs, empty):
    model = _path("piece_bpe_32k.model")
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    got = token_counts.count_tokens(docs, model, limit=60)
    want = Counter((k, len(t.encode()), len(pieces.encode(t)), len(pieces.encode(t)) > 60) for k, t in _rows(docs))
    assert Counter(tuple(r)[:4] for r in got.collect()) == want
    with open(model, "rb") as f:
        counter = token_counts.PrefixCounter(f.read())
    for text in ["the  quick brown\nfox", "   indented text ", "naïve 日本"]:
        words = counter.words_of(text)
        counter.learn(set(words))
        for limit in range(1, 8):
            fitting = max(k for k in range(len(text) + 1) if len(pieces.encode(text[:k])) <= limit)
            assert counter.fitting(words, limit) == fitting
    assert token_counts.count_tokens(empty, model).isEmpty()


def test_token_files_give_back_every_document(docs, empty, tmp_path):
    path = _path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = sorted(map(tuple, token_files.token_file_digests(docs, path, folder=str(tmp_path / "ids")).collect()),
                 key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((k for k, _ in _rows(docs)), key=lambda k: (k is not None, k))
    assert [r[1] for r in got] == [sum(r[2] for r in got[:k]) for k in range(len(got))]
    want = Counter()
    for key, text in _rows(docs):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        want[key, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))] += 1
    assert Counter((r[0], r[2], r[3]) for r in got) == want
    assert token_files.token_file_digests(empty, path, folder=str(tmp_path / "none")).isEmpty()


def test_damaged_token_file_is_noticed(tmp_path):
    import pyarrow.fs as pafs

    path = tmp_path / "one.zst"
    with path.open("wb") as out:
        writer = token_files.FrameWriter(out)
        writer.add(7, b"\1\0\0\0" * 500_000)
        writer.add(8, b"\2\0\0\0")
        writer.close()
    with pafs.LocalFileSystem().open_input_file(str(path)) as source:
        assert list(token_files.FrameReader(source).documents([1])) == [(8, 500_000, b"\2\0\0\0")]
    data = bytearray(path.read_bytes())
    data[12] ^= 255
    path.write_bytes(data)
    with pafs.LocalFileSystem().open_input_file(str(path)) as source, pytest.raises(Exception):
        list(token_files.FrameReader(source).documents())


def test_url_rules(spark):
    rules = url_filter.rules_table(spark, [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")])
    urls = {
        "http://a.Example.NET/en/1?x=1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.com/de/#top": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com/den": ("example.com", "/den", None, "allow"),
        "http://shop.net": ("shop.net", "", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate([*urls, None])], "page_id int, url string, host string")
    got = {r[0]: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate([*urls.values(), urls[None]]))
    assert url_filter.judge_urls(pages.limit(0), rules).isEmpty()
    assert url_filter.judge_urls(pages, rules.limit(0), otherwise="block").where("verdict = 'block'").count() == len(got)


def _shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    sets, root = [_shingles(t) for _, t in rows], list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    first = {}
    for k, (key, _) in enumerate(rows):
        first[find(k)] = min(first.get(find(k), math.inf), key)
    return Counter((key, len(sets[k]), first[find(k)]) for k, (key, _) in enumerate(rows))


def test_similarity_join_agrees_with_all_pairs(docs, empty):
    with_ids = docs.where("doc_id is not null")
    got = similarity_join.similar_documents(with_ids)
    assert Counter(map(tuple, got.collect())) == _components(_rows(with_ids))
    assert similarity_join.similar_documents(empty).isEmpty()
    kept = similarity_join.one_of_each(docs)
    assert kept.columns == docs.columns
    want = {c for _, n, c in _components(_rows(with_ids)) if n}
    assert sorted(r[0] for r in kept.where("doc_id is not null and length(trim(text)) > 0 and text rlike '\\\\S'").collect()) == sorted(want)


def test_long_words_of_swapped_letters_stay_apart(spark):
    turns = [0]
    while len(turns) < 4096:
        turns += [1 - t for t in turns]
    rows = [(k, "".join(letters[t] for t in turns)) for k, letters in enumerate(["ab", "ba", "AB"], 1)]  # made up for the test
    found = similarity_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 1, 2), (3, 1, 1)]


def test_only_texts_that_may_have_copies_are_moved(spark, monkeypatch):
    base = [f"word{k}" for k in range(40)]
    docs = spark.createDataFrame([(k, " ".join([*base, f"end{k}"])) for k in range(3)] + [(9, "alone")], "doc_id bigint, text string")
    seen = []
    components = similarity_join.connected_components
    monkeypatch.setattr(similarity_join, "connected_components", lambda links: seen.append(links) or components(links))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        kept = similarity_join.one_of_each(docs)
        links, dropped = (df._jdf.queryExecution().executedPlan().toString() for df in (seen[0], kept))
        assert sorted(r["doc_id"] for r in kept.collect()) == [0, 9]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in links and "LeftSemi" in links
    assert "BroadcastHashJoin" in dropped and "SortMergeJoin" not in dropped


def test_split_groups_give_the_same_components(docs, monkeypatch):
    monkeypatch.setattr(similarity_join, "TILE_SHINGLES", 200)
    with_ids = docs.where("doc_id is not null")
    assert Counter(map(tuple, similarity_join.similar_documents(with_ids).collect())) == _components(_rows(with_ids))


def test_members_of_the_smaller_group_visit_the_larger(spark):
    nodes = [(k, 7) for k in range(50)] + [(100, 3), (101, 9), (102, 9)]
    rows = spark.createDataFrame([(n, g, 10, 1) for n, g in nodes] + [(200, 8, 90, 1)], "node bigint, grp bigint, n bigint, token bigint")
    met = similarity_join._visits(rows, rows.select("node", "grp"))
    assert sorted(map(tuple, met.collect())) == [(100, 7), (100, 9), (101, 7), (102, 7)]  # 200 is too long for the others


def test_benchmark_items_are_found_whatever_surrounds_them(spark, docs, empty):
    item = "Which of the seven made-up rivers flows north past the old mill at Ober-Test?"
    items = spark.createDataFrame([(1, item), (2, "too short to tell"), (3, None)], "item_id int, text string")
    filler = "words about nothing at all " * 400
    leaked = spark.createDataFrame([(900, filler + item.upper().replace(" ", "\n") + filler), (901, filler)], "doc_id bigint, text string")
    table = leaked.unionByName(docs.select("doc_id", "text"))
    assert [tuple(r) for r in decontamination.find_items(table, items).collect()] == [(900, 1, 1.0)]
    assert decontamination.without_items(table, items).count() == table.count() - 1
    # Made-up sentences in scripts without spaces; short ones are no evidence.
    items = spark.createDataFrame([(1, "七条虚构的河流中哪一条向北流过旧磨坊？"), (2, "向北流过旧磨坊")], "item_id int, text string")
    leaked = spark.createDataFrame([(900, "无关的话。" * 400 + "七条虚构的河流中,哪一条向北流过旧磨坊" + "别的话" * 90), (901, "流过的河流" * 90)],
                                   "doc_id bigint, text string")
    assert [(r[0], r[1]) for r in decontamination.find_items(leaked, items).collect()] == [(900, 1)]
    assert decontamination.find_items(empty, items).isEmpty()
    assert decontamination.find_items(table, items.limit(0)).isEmpty()


def test_items_of_all_sizes_are_found_as_by_comparing_all(spark):
    rnd = random.Random(8)
    words = ["".join(rnd.choices("abcdefg", k=5)) for _ in range(400)]  # made up
    items = [(k, " ".join(rnd.choices(words, k=n))) for k, n in enumerate([4, 5, 5, 6, 9, 17, 40, 90, 300, 2000] * 6)]
    texts = []
    for k in range(60):
        parts = [rnd.choices(words, k=50)]
        for _, t in rnd.sample(items, k % 12):
            cut = t.split()
            for at in rnd.sample(range(len(cut)), len(cut) * rnd.choice([0, 0, 1, 4]) // 100):
                cut[at] = "changed"
            parts += [cut, rnd.choices(words, k=30)]
        texts.append((k, " ".join(w for p in parts for w in p)))

    def grams(text):
        w = text.split()
        return {tuple(w[a:a + 5]) for a in range(len(w) - 4)}

    sets = {i: grams(t) for i, t in items}
    want = {(d, i) for d, t in texts for own in [grams(t)] for i, g in sets.items() if g and len(g & own) >= 0.8 * len(g)}
    got = decontamination.find_items(spark.createDataFrame(texts, "doc_id int, text string"),
                                     spark.createDataFrame(items, "item_id int, text string")).collect()
    assert len(want) > 200 and {(r[0], r[1]) for r in got} == want and len(got) == len(want)


def test_language_spans(spark, empty):
    rnd = random.Random(3)
    made_up = {"aa": "ba na ta ma la".split(), "oo": "crosh stron blont frond".split()}
    text = {k: [" ".join("".join(rnd.choices(v, k=2)) for _ in range(40)) for _ in range(30)] for k, v in made_up.items()}
    rows = [(k, t, lang) for k, (lang, t) in enumerate((lang, t) for lang, ts in text.items() for t in ts)]
    table = spark.createDataFrame([*rows, (100, None, "aa"), (101, "12 !", None), (102, "½ ② \u0301_", None)], "doc_id int, text string, lang string")
    model = language_id.fit(table.where("doc_id % 3 <> 0"))
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(table, model).collect()}
    assert got == {k: lang for k, _, lang in rows} | {100: "und", 101: "und", 102: "und"}
    mixed = text["aa"][0] + " " + text["oo"][0]
    words, labels, _ = language_id.Labeller(model).label([mixed])[0]
    assert language_id.spans(words, labels, model.languages) == [("aa", 0, 40), ("oo", 40, 80)]
    assert language_id.keep_identified(table, model).count() == len(rows)
    nothing = language_id.fit(table.limit(0))
    assert {r["lang_pred"] for r in language_id.predict(table, nothing).collect()} == {"und"}
    assert language_id.predict(empty, model).isEmpty()


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site, name.</header>
    <nav><ul><li><a href="/">Home</a><li><a href="/x">More</a></ul></nav><div class="cookie-notice">We use cookies, fine?</div>
    <div id="story"><h1>A &amp; B</h1><p>It was,  they said,\n a day. <b>And</b> so on, and on.<p>Short.</p>
    <script>var p = "<p>no</p>";</script><form><p>Your name, please.</p></form>
    <div class="comments"><p>Nice, very nice, thanks.</p></div></div><aside>Read this, too.</aside><footer>&copy; us</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>cut off, he")],
                                  "page_id int, url string, html string")
    got = {r[0]: r[2] for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "A & B\nIt was, they said, a day. And so on, and on.\nShort.", 2: "", 3: "", 4: "cut off, he"}
    assert main_text.extract_main_text(pages.limit(0)).isEmpty()


@pytest.mark.parametrize("opened", ["<div>", "<div class=sidebar>", "<p><b>"])
def test_deeply_nested_pages_take_time_in_proportion(opened):
    begun = time.process_time()
    page = "<article><p>It was, they said, a day.</p></article>" + opened * 50_000
    assert main_text.main_text(page) == "It was, they said, a day."
    assert time.process_time() - begun < 30  # a cost that grows with the square takes many minutes


def test_backoff_model_is_normalised_and_counts_right(docs, empty):
    marked = docs.withColumn("learn", F.col("doc_id") % 2 == 0)
    got = backoff_lm.score_documents(marked, "learn").collect()
    assert len(got) == docs.count()
    words = {k: [*t.encode().lower().split(), None] for k, t in _rows(docs)}
    count = Counter(w for k, t in _rows(docs) if k is not None and k % 2 == 0 for w in [*t.encode().lower().split(), None])
    total = sum(count.values())
    for r in got:
        own = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in count for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))
    model = backoff_lm.fit(backoff_lm.word_pairs(marked.withColumn("learn", F.lit(True)), "doc_id", "text", "learn"))
    sums = (model.seen.join(model.words, "word").groupBy("prev")
            .agg(F.sum("chance").alias("seen"), F.sum(model.unigram(F.col("count"))).alias("covered"))
            .join(model.weights, "prev").select((F.col("seen") + F.col("weight") * (1 - F.col("covered"))).alias("sum")))
    assert all(r["sum"] == pytest.approx(1) for r in sums.collect())
    assert backoff_lm.score_documents(empty.withColumn("learn", F.lit(True)), "learn").isEmpty()


def test_two_hundred_languages(spark):
    rows = spark.createDataFrame([(k, chr(0x4E00 + k) * 30, f"l{k}") for k in range(200)], "doc_id int, text string, lang string")
    got = language_id.predict(rows, language_id.fit(rows)).select("doc_id", "lang_pred").collect()
    assert sum(r.lang_pred == f"l{r.doc_id}" for r in got) > 190


def test_words_are_forgotten_by_their_bytes(monkeypatch):
    monkeypatch.setattr(batches, "MEMORY_BYTES", 3 * batches.ENTRY_BYTES)
    known = batches.Remembered()
    known.learn({"a": b"1", "b": b"2"})
    assert not known.make_room() and len(known) == 2
    known.learn({"c" * 200: b"3"})  # one long word takes as much as many short ones
    assert known.make_room() and not known and not known.size


def test_fingerprints_give_back_what_differs(spark, docs, empty):
    got = fingerprints.fingerprint_edits(docs).collect()
    rows = sorted(_rows(docs), key=lambda r: (r[0] is not None, r[0]))  # the one repeated id repeats its text
    want = Counter()
    for (key, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        part = len(text) // 4
        edited = text[:len(text) - part] + after[:part]
        want[key, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:3] for r in got) == want
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)
    assert fingerprints.fingerprint_edits(empty).isEmpty()
    pair = spark.createDataFrame([("One. Two. Three.", "One. 2. Three. Four.")], "a string, b string")
    found = (pair.select(fingerprints.digests(F.col("a")).alias("x"), fingerprints.digests(F.col("b")).alias("y"))
             .withColumn("s", fingerprints.sketch("x")).withColumn("t", fingerprints.sketch("y"))
             .withColumn("d", fingerprints.subtract("s", "t")).withColumn("p", fingerprints.peel("d")).first())
    assert set(found["p"]["found"]) == set(found["x"]) ^ set(found["y"])


def test_fingerprints_give_back_every_difference_of_long_texts(spark):
    def numbered(numbers):
        return "".join(f"Item {k}.\n" for k in numbers)

    texts = [numbered(range(600)), numbered(range(600, 640)), numbered(range(600, 680)), numbered(range(700, 1900))]
    sets = [set(t.splitlines()) for t in texts]
    got = fingerprints.fingerprint_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for r in got:
        text, after = texts[r["doc_id"]], texts[(r["doc_id"] + 1) % 4]
        part = len(text) // 4
        edited = set((text[:len(text) - part] + after[:part]).splitlines())
        own, following = sets[r["doc_id"]], sets[(r["doc_id"] + 1) % 4]
        assert r["n_recovered"] == len(own ^ edited)
        assert r["near_edited"] == pytest.approx(len(own & edited) / len(own | edited))
        assert r["near_next"] == pytest.approx(len(own & following) / len(own | following))
    assert len(got) == 4


PROSE = "<p>It was, they said, a long day. It rained, and so on, and on.</p><p>Then, at last, it stopped; all went home.</p>"
PROSE_TEXT = "It was, they said, a long day. It rained, and so on, and on.\nThen, at last, it stopped; all went home."


@pytest.mark.parametrize("page, want", [
    (f"<article><h1>Rain</h1><p>In short</p><div>{PROSE}</div></article>", f"Rain\nIn short\n{PROSE_TEXT}"),
    (f"<article><header><h1>Rain</h1></header><div>{PROSE}</div></article>", f"Rain\n{PROSE_TEXT}"),
    (f"<body><div><h1>Rain</h1><div>{PROSE}</div></div></body>", f"Rain\n{PROSE_TEXT}"),
    (f"<body><div class='content has-sidebar'>{PROSE}</div><div class='sidebar'><p>Ask us, now.</p></div></body>", PROSE_TEXT),
    (f"<body><div class='social'>{PROSE}</div><div class='site-footer'>By us, here.</div></body>", PROSE_TEXT),
    (f"<article>{PROSE}<figure><img src='a'><figcaption>A wet street</figcaption></figure><ul><li><a href='b'>Maps</a></li></ul></article>",
     f"{PROSE_TEXT}\nA wet street\nMaps"),
    (f"<body><ul><li><a href='b'>Home</a></li></ul>{PROSE}<div class='comment-list'>{PROSE * 3}</div></body>", PROSE_TEXT),
])
def test_main_text_keeps_the_whole_article(page, want):
    assert main_text.main_text(page) == want


def test_backoff_scores_of_many_blocks_are_those_of_one(spark, monkeypatch):
    texts = [" ".join(f"w{(k * j) % (7 + k % 5)}" for j in range(k % 9)) + (" rare" * (k % 11 == 0)) for k in range(60)]
    docs = spark.createDataFrame([(k, t, k % 7 != 2) for k, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    whole = backoff_lm.score_documents(docs.coalesce(1), "learn").orderBy("doc_id").collect()
    monkeypatch.setattr(backoff_lm, "BLOCK_BYTES", 1)
    monkeypatch.setattr(backoff_lm, "RANGE_TOKENS", 50)
    monkeypatch.setattr(backoff_lm, "COMMON", 4)
    cut = backoff_lm.score_documents(docs.repartition(3), "learn").orderBy("doc_id").collect()
    assert [r[:5] for r in cut] == [r[:5] for r in whole]
    assert [x for r in cut for x in r[5:]] == pytest.approx([x for r in whole for x in r[5:]])


def test_backoff_model_sends_few_bytes_for_each_token(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "true AS learn",
                                       "array_join(transform(sequence(1, 500), k -> concat('w', (id * k * k + 7 * k) % 5003)), ' ') AS text")
    model = backoff_lm.fit(backoff_lm.word_pairs(docs.coalesce(1), "doc_id", "text", "learn"))
    tables = model.blocks.select(F.length("words") + F.length("tokens")).union(model.counts.select(F.length("sums")))
    assert tables.agg(F.sum(tables.columns[0])).first()[0] < 4 * model.tokens
