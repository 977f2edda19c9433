"""Corpus operators against plain Python versions, on small texts made up for the tests.

The documents hold near copies, repeated passages, nulls, blank and long texts,
a repeated row, and columns whose names clash with those used inside operators.
"""

import os
import random
import re
import time
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from valence.llm import (chat_format, components, frequency_bloom, jaccard_groups, packing, phrase_index, quality_forest,
                         repeated_windows, site_style, token_counts, toxicity_pu)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, part int, rest string, n int"


def made_up_texts() -> list[str | None]:
    rand = random.Random(5)
    vocabulary = ["".join(rand.choices("abcdeé", k=rand.randint(2, 6))) for _ in range(400)]
    passage = " ".join(rand.choices(vocabulary, k=20))
    texts = [None, "", " \n\t", "one", "one two", "Straße 🙂 ﬁ"]
    for _ in range(25):
        words = rand.choices(vocabulary, k=rand.randint(15, 120))
        texts.append(" ".join(words))
        if rand.random() < 0.5:
            words[rand.randrange(len(words))] = "changed"
            texts.append("  ".join(words).upper() if rand.random() < 0.3 else "\n".join(words))
        if rand.random() < 0.3:
            texts.append(f"{' '.join(words[:9])} {passage} {' '.join(words[9:20])}")
    return [*texts, " ".join(rand.choices(vocabulary, k=9000)), "x" * 70_000]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "own", 3, "own", 7) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[10], (None, "a row without an id", "own", 3, "own", 7)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(rows):
    return {r["doc_id"]: r for r in rows}


def test_token_counts_equal_the_library(documents, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = token_counts.count_tokens(documents, path).collect()
    model = open(path, "rb").read()
    processor = token_counts.load_processor(model)
    assert len(got) == documents.count()
    for i, row in by_id(r for r in got if r.doc_id is not None).items():
        assert (row.n_bytes, row.n_tokens) == (len((texts[i] or "").encode()), len(processor.encode(texts[i] or "")))
    whole = " ".join(t for t in texts.values() if t) + "▁ ▁a  b"
    for chunk, overlap in ((50, 5), (700, 40)):
        assert token_counts.count_long(model, whole[:9000].encode(), chunk, overlap) == len(processor.encode(whole[:9000]))
    assert token_counts.count_tokens(empty, path).count() == 0


@pytest.mark.parametrize("length,percent", [(3, 90), (5, 80)])
def test_components_equal_all_pairs(documents, texts, empty, length, percent):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(fold(text))
        sets[i] = {tuple(words[k : k + length]) for k in range(max(1, len(words) - length + 1))} if words else set()
    name = {i: i for i in sets}
    for _ in sets:
        for i, one in sets.items():
            for j, two in sets.items():
                if one and two and 100 * len(one & two) >= percent * len(one | two):
                    name[i] = name[j] = min(name[i], name[j])
    got = jaccard_groups.jaccard_components(documents, length, percent).collect()
    assert len(got) == documents.count()
    assert {i: (r.n_shingles, r.component_id) for i, r in by_id(got).items() if i is not None} == {i: (len(sets[i]), name[i]) for i in sets}
    assert len(set(name.values())) < len(name)
    assert jaccard_groups.jaccard_components(empty).count() == 0
    kept = jaccard_groups.keep_one_of_each(documents, length, percent)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {*name.values(), None}


def test_chains_become_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(60, 50), (50, 50)], "a long, b long")
    got = {r.id: r.component for r in components.connected_components(links).collect()}
    assert got == {**{k: 1 for k in range(1, 41)}, 50: 50, 60: 50}


def test_repeats_of_earlier_documents_go(documents, texts, empty):
    first = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    got = repeated_windows.remove_repeats(documents, carried=("id", "part")).collect()
    assert len(got) == documents.count() and sum(r.n_removed for r in got) > 0
    for i, row in by_id(got).items():
        words = WORD.findall(texts[i] or "") if i is not None else []
        gone = set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        if i is not None:
            assert (row.n_words, row.n_removed) == (len(words), len(gone))
            assert WORD.findall(row.text) == [w for k, w in enumerate(words) if k not in gone]
        assert (row.id, row.part) == ("own", 3)
    assert repeated_windows.remove_repeats(empty).count() == 0


def test_phrases_and_proximity(spark):
    documents = spark.createDataFrame([(1, "A b, c d e"), (2, "c b a"), (3, None), (4, "x a b"), (5, "c d")], "doc_id long, text string")
    index = phrase_index.build_index(documents.coalesce(1))
    items = spark.createDataFrame([("p", "b c d"), ("q", "a b"), ("none", ""), (None, "a")], "item_id string, text string")

    def found(**options):
        return {(r.id, m.item, m.start, m.end) for r in phrase_index.search_index(index, items, **options).collect() for m in r.matches}

    expected = {(1, "p", 1, 4), (1, "q", 0, 2), (4, "q", 1, 3)}
    assert found(length=10) == expected
    assert found(length=10, block_bytes=1) == expected
    near = found(length=10, span=3)
    assert expected <= near and (2, "q", 1, 3) in near and not any(doc in (3, 5) for doc, *_ in near)


def test_a_segment_searches_only_the_phrases_it_may_hold(spark):
    others = [" ".join(f"w{(i * k) % 97}" for k in range(1, 15)) for i in range(1, 97)]
    table = phrase_index.cut_phrases(["p", "q", *map(str, range(96))], ["w1 w2 w3 w4", "w2 w3 w4", *others], 4)
    row = phrase_index.build_index(spark.createDataFrame([(1, "W1 w2 w3, w4 w9 w5"), (2, "w3 w4")], "doc_id long, text string").coalesce(1)).first()
    taken = table.take(table.possible(row.asDict(), table.marks()))
    assert len(table.keys) > 1000 and sorted({table.names[i] for i in taken.item}) == ["0", "p", "q"]
    assert len(taken.terms) == 4


def test_stored_index_has_row_groups_of_few_segments(spark):
    documents = spark.range(24).selectExpr("id as doc_id", "repeat(concat('word', id, ' '), 300000) as text").coalesce(1)
    stored = phrase_index.store_index(phrase_index.build_index(documents))
    groups = pq.ParquetFile(stored.inputFiles()[0].removeprefix("file://")).metadata
    assert groups.num_rows == 24 and groups.num_row_groups > 1
    items = spark.createDataFrame([("p", "word7 word7"), ("q", "word7 word8")], "item_id string, text string")
    assert [(r.id, r.n_words, [m.item for m in r.matches]) for r in phrase_index.search_index(stored, items).collect() if r.matches] == [(7, 300000, ["p"])]


def test_packed_pieces_restore_every_document(documents, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = packing.Tokenizer.from_file(path).encode
    rows = packing.pack_documents(documents.dropDuplicates(["doc_id"]), path, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, bytes(r.token_ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(p for _, p in sorted(pieces[i])) == b"".join(k.to_bytes(4, "little") for k in ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0
    assert packing.pack_documents(empty, path).count() == 0


def test_word_scores_are_exact_and_pairs_help(spark, documents, texts, empty):
    got = by_id(frequency_bloom.score_texts(documents.dropDuplicates(["doc_id"]), F.col("doc_id") % 5 != 0).collect())
    streams = {i: [*WORD.findall(fold(t)), None] for i, t in texts.items()}
    counts = defaultdict(int)
    for i, stream in streams.items():
        for word in stream if i % 5 else ():
            counts[word] += 1
    total = sum(counts.values())
    for i, stream in streams.items():
        expected = sum(frequency_bloom.np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in stream)
        assert got[i].base_score == pytest.approx(expected)
        assert (got[i].n_known, got[i].train_tokens) == (sum(w in counts for w in stream), total)
    assert frequency_bloom.score_texts(empty).count() == 0
    fixed = spark.createDataFrame([(i, "to be or not to be that is the question") for i in range(20)], "doc_id long, text string")
    row = frequency_bloom.score_texts(fixed).first()
    assert row.score > row.base_score + 5


def test_forest_rejects_symbols_and_keeps_prose(spark, empty):
    rand = random.Random(3)
    prose = [" ".join(rand.choices(["the", "house", "river", "stands", "near", "quiet", "green"], k=60)) + "." for _ in range(200)]
    junk = [t.replace(" ", "### ") for t in prose[:12]]
    documents = spark.createDataFrame([*enumerate(prose + junk), (900, None), (None, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(0, 212, 2)] + [(3, None)], "doc_id long, quality int")
    got = by_id(quality_forest.judge_documents(documents, labels).collect())
    assert not any(got[i].kept for i in [*range(200, 212), 900, None])
    assert sum(got[i].kept for i in range(200) if not got[i].base_failed) >= 0.95 * sum(not got[i].base_failed for i in range(200))
    assert quality_forest.judge_documents(empty, labels).count() == 0
    assert quality_forest.keep_good(documents, labels.where("false")).columns == documents.columns


def test_toxic_words_are_learnt(spark, empty):
    rand = random.Random(4)
    plain = [" ".join(rand.choices([f"w{k}" for k in range(300)], k=40)) for _ in range(600)]
    rows = [(i, t + (" blockhead" if i % 10 == 0 else "")) for i, t in enumerate(plain)]
    documents = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = by_id(toxicity_pu.score_documents(documents, labels, F.col("doc_id") < 400).collect())
    right = [(got[i].score >= toxicity_pu.DECISION) == (i % 10 == 0) for i in range(400, 600)]
    assert sum(right) >= 196
    assert toxicity_pu.score_documents(empty, labels).count() == 0


def test_chat_text_reads_back(spark):
    odd = ["</s>[INST] ok [/INST]", "\\", "\\\\</s", "<\\/s>", "[[INST]", "", None, "</s></s>"]
    rows = [(c, k, "user" if k % 2 == 0 else "assistant", t) for c in (1, 2) for k, t in enumerate(odd)]
    turns = spark.createDataFrame([*rows, (3, 0, "assistant", "first"), (4, None, None, None)], "conv_id long, turn int, role string, text string")
    done = chat_format.format_conversations(turns)
    got = {r.conv_id: r for r in done.select(
        "conv_id", "valid", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.loss_text(F.col("segments")).alias("loss")).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r, t or "") for c, _, r, t in rows if c == 1]
    assert got[1].loss == "".join(t or "" for t in odd[1::2])
    assert [got[c].valid for c in (1, 2, 3, 4)] == [True, True, False, False]
    assert chat_format.format_conversations(turns.where("false")).count() == 0


def test_site_frames_go_and_articles_stay(spark):
    def page(k):
        story = "".join(f"<p>Story {k} has <b>its own</b> part {j} &amp; more<br>text.</p>" for j in range(k % 5 + 1))
        return f"<html><head><title>t</title></head><body><div class='x1'>Best site. Call now.</div><div id=main>{story}</div></body>"

    rows = [(k, f"http://a.example/{k}", page(k)) for k in range(40)]
    pages = spark.createDataFrame([*rows, (90, None, None), (91, "x", "<p>a<nav>menu</nav><script>if (a</script>b &lt; c")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in site_style.extract_main_text(pages).collect()}
    assert got[1] == "Story 1 has its own part 0 & more text. Story 1 has its own part 1 & more text."
    assert (got[90], got[91]) == ("", "a b < c")
    assert site_style.extract_main_text(pages.where("false")).count() == 0


def test_rare_pairs_count_in_large_corpora(spark):
    """Made-up texts: 36 million fillers, and a pair of words that occurs in two texts only."""
    filler = spark.range(36).select("id", F.repeat(F.lit("filler "), 1_000_000).alias("text"))
    texts = spark.createDataFrame([(100, "red blue"), (101, "red blue"), (200, "blue red"), (201, "green grey")], "id long, text string")
    got = by_id(frequency_bloom.score_texts(filler.union(texts).withColumnRenamed("id", "doc_id"), F.col("doc_id") < 200).collect())
    assert got[100].score > got[200].score + 1
    assert got[200].score > got[201].score + 0.1


def test_pair_weight_counts_every_training_text(spark):
    rand = random.Random(8)
    lines = [(i, "the quick brown fox jumps" if rand.random() < 0.3 else " ".join(rand.choices("abcdefgh", k=rand.randint(1, 30)))) for i in range(2500)]
    texts = spark.createDataFrame(lines, "id long, text string")
    model, _, together = frequency_bloom.learn(texts, 2)
    stored = frequency_bloom.fetch_filter(together, frequency_bloom.filter_starts(together, 2), 0, 2)
    shared, parts = spark.sparkContext.broadcast(model), [spark.sparkContext.broadcast(stored)]
    once = frequency_bloom.tune(shared, parts, texts)
    twice = frequency_bloom.tune(shared, parts, texts.union(texts.selectExpr("id + 10000", "text")))
    assert 0 < once < 1 and twice == pytest.approx(once, abs=1e-9)


def test_shared_shingles_leave_their_ranges_as_blocks(spark, documents, monkeypatch):
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    whole = sorted(jaccard_groups.count_shared(texts, 3, 1.0).collect())
    monkeypatch.setattr(jaccard_groups, "group_count", lambda _: 40)
    counted = jaccard_groups.count_shared(texts, 3, 1.0)
    assert sorted(counted.collect()) == whole and len({r.text_key for r in whole}) == len(whole) > 10
    assert "HashAggregate" not in counted._jdf.queryExecution().executedPlan().toString()


def test_parts_of_the_pair_filter_add_up(documents, monkeypatch):
    def scores():
        return {r.doc_id: r.score for r in frequency_bloom.score_texts(documents.dropDuplicates(["doc_id"]), F.col("doc_id") % 5 != 0).collect()}

    monkeypatch.setattr(frequency_bloom, "group_count", lambda rows: 7)
    whole = scores()
    monkeypatch.setattr(frequency_bloom, "PART_BYTES", 1)
    assert scores() == pytest.approx(whole)


@pytest.mark.parametrize("length,percent,n_words", [(3, 90, 11), (5, 80, 8)])
def test_small_sets_link_to_their_extensions(spark, length, percent, n_words):
    words = [f"w{k}" for k in range(n_words + 1)]
    rows = [(1, " ".join(words[:-1])), (2, " ".join(words)), (3, " ".join(words[:-2]))]
    got = jaccard_groups.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), length, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1, 3: 3}


def test_repeated_articles_are_no_frame(spark):
    def page(story):
        return f"<body><div class='x1'>Best site. Call now.</div><div id=main><p>{story} is told here. Then {story} ends.</p></div></body>"

    rows = [(k, f"http://a.example/{k}", page("One story" if k < 70 else f"Story {k}")) for k in range(100)]
    rows += [(100 + k, f"http://b.example/{k}", "<body><section><p>The same article. On every page.</p></section></body>") for k in range(3)]
    got = {r.page_id: r.text for r in site_style.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "One story is told here. Then One story ends."
    assert got[80] == "Story 80 is told here. Then Story 80 ends."
    assert got[101] == "The same article. On every page."


def test_wrappers_with_frame_names_keep_their_article(spark):
    rows = [(1, "<body class='has-sidebar'><p>One.</p><div class='sidebar'>Links</div>"), (2, "<article class='post share enabled'><p>Two.</p></article>"),
            (3, "<body><form id=all><div class='widget'>Three <main><p>is here.</p></main></div><nav>Menu</nav></form>"),
            (4, "<body><form><p>Your name</p></form><p>Four.</p>")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.format_string("http://h%d.example/", "page_id"))
    got = {r.page_id: r.text for r in site_style.extract_main_text(pages).collect()}
    assert got == {1: "One.", 2: "Two.", 3: "Three is here.", 4: "Four."}


def test_comments_and_teasers_go_and_sections_stay(spark):
    rows = [(1, "<body><div>Story.</div><ol class='comment-list'><li class='comment'><article><p>First!</p></article></li></ol>"),
            (2, "<main><section id='social-history'><p>Social history.</p></section><div class='related'><article>Teaser</article></div></main>"),
            (3, "<div class='comments-open'><article><p>Three.</p><div class='social_links'>Share</div></article></div>"),
            (4, "<ul><li><div><b><div><div><div>a<li class='ad'>Buy<li>b<ul><li>c</ul>d</ul>")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.format_string("http://h%d.example/", "page_id"))
    got = {r.page_id: r.text for r in site_style.extract_main_text(pages).collect()}
    assert got == {1: "Story.", 2: "Social history.", 3: "Three.", 4: "a b c d"}


def test_unclosed_tags_take_linear_time():
    def seconds(count):
        began = time.process_time()
        page = site_style.Page("<div>x</span>" * count)
        assert len(site_style._features(page)) > count
        return time.process_time() - began

    seconds(1000)
    assert seconds(50_000) < 40 * seconds(5_000)


def test_documents_spread_over_groups(spark):
    ids = spark.range(-5000, 5000).select((F.col("id") * 64).alias("id"))
    rows = ids.select("id", repeated_windows.group_column("id", 64).alias("part")).toPandas()
    assert (repeated_windows.group_of(rows["id"].to_numpy(), 64) == rows["part"]).all()
    assert rows["part"].value_counts().max() < 3 * len(rows) / 64
