"""Each operator against a brute-force version, an exact round trip or held-out labels, on small rows.

All texts are made up for these tests, among them the insults and the licence notices.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import (
    components,
    decontaminate,
    elias_fano,
    html_text,
    license_scan,
    ngram_join,
    packing,
    sentence_spans,
    shingles,
    store,
    syncmers,
    token_files,
    tokens,
    toxicity,
    warc,
)

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR is not set")
WORDS = "river stone amber lantern of the and quiet harbour meadow thirty copper été größe ñandú walks sings under".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)).capitalize() + "."


def text(rng: random.Random, n: int) -> str:
    return " ".join(sentence(rng, rng.randint(4, 14)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents with nulls, empty and long texts, repeated rows and repeated ids."""
    rng = random.Random(7)
    long = text(rng, 900)
    odd = [None, "", " \n ", "a", "!!!", "two words", "tab\tand  spaces \n\n end ", long, long + " More here.", "\r\nold"]
    found = [(k, x) for k, x in enumerate([*odd, *(text(rng, rng.randint(1, 30)) for _ in range(40))])]
    return [*found, found[20], found[20], (21, found[22][1]), (None, "no id at all"), (None, None), (-5, found[30][1])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The same as a table whose other columns have names that operators use."""
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return made.withColumns({"start": F.lit(1), "run": F.lit("x"), "digest": F.lit(2), "words": F.lit(3), "first": F.lit(4)})


def nulls_first(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))


@needs_vocabulary
def test_encoder_equals_the_library(rows):
    encoder = tokens.Encoder(VOCABULARY)
    odd = ["<|endoftext|> a", "it's, isn't.\nSo", "a\x1cb", "x y", "\n\na", "1,234.5 %", "ends with space "]
    for x in [*(t for _, t in rows if t), *odd, *odd]:
        assert encoder.encode(x) == encoder.library(x), x[:50]


@pytest.mark.parametrize("values", [[], [5], [0, 0, 0], [-3, 0, 9, 9, 10**12], sorted(random.Random(1).choices(range(10**6), k=3000))])
def test_elias_fano_gives_back_every_element(values):
    coded = elias_fano.EliasFano(elias_fano.pack(np.array(values, np.int64)))
    assert coded.values().tolist() == values
    assert [coded[k] for k in range(len(coded))] == values


@needs_vocabulary
def test_token_files_round_trip(spark, docs, rows):
    folder = store.new_folder(spark, "test")
    token_files.write_token_files(docs, folder, VOCABULARY, max_ids=3000)
    manifest = token_files.read_manifest(spark, folder)
    assert manifest.count() > 1
    found = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r["start"])
    library = tokens.Encoder(VOCABULARY).library
    start = 0
    assert len(found) == len(rows)
    for row, (doc_id, x) in zip(found, nulls_first(rows), strict=True):
        ids = np.append(np.frombuffer(library(x or ""), "<u2"), 0).astype("<u4")
        assert (row["doc_id"], row["start"], bytes(row["ids"])) == (doc_id, start, ids.tobytes())
        start += len(ids)


@needs_vocabulary
def test_packed_sequences_hold_every_id_once(spark, docs):
    unique = docs.filter("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pieces_of(unique, VOCABULARY, 64).cache()
    packed = packing.pack(pieces, 64, group_rows=40).cache()
    assert packed.count() == pieces.count()
    by_sequence = {}
    for row in packed.orderBy("sequence_id", "offset").collect():
        assert row["offset"] == by_sequence.get(row["sequence_id"], 0)
        by_sequence[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(by_sequence.values()) <= 64
    lengths = np.array([r["length"] for r in pieces.collect()])
    assert packing.lower_bound(lengths, 64) <= len(by_sequence) <= packing.lower_bound(lengths, 64) + 1
    made = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed, unique, VOCABULARY).collect()}
    assert {k: len(v) for k, v in made.items()} == by_sequence
    row = packed.filter("length > 5").first()
    ids = np.array(made[row["sequence_id"]][row["offset"] :][: row["length"]], "<u4")
    assert zlib.crc32(ids) == row["ids_crc32"]


def test_lower_bound_counts_large_pieces():
    assert packing.lower_bound(np.array([6, 6, 6]), 10) == 3
    assert packing.lower_bound(np.array([5, 5, 5, 5]), 10) == 2
    assert packing.lower_bound(np.array([10]), 10) == 1


def test_benchmark_passages_against_all_windows(spark, docs, rows):
    rng = random.Random(3)
    items = [(k, " ".join((rows[k + 12][1]).split()[3:18])) for k in range(8)] + [(90, "two words"), (91, None), (92, ""), (None, "a")]
    items += [(93, text(rng, 2)), (1, items[1][1])]
    found = decontaminate.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), window=6)
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, x in items:
        words = fold(x)
        for k in range(max(1, len(words) - 5) if words else 0):
            windows.setdefault(tuple(words[k : k + 6]), set()).add(item)
    expected = Counter()
    for doc_id, x in rows:
        words, hit, names = fold(x), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if (got := windows.get(tuple(words[k : k + n]))) is not None:
                    hit |= set(range(k, k + n))
                    names |= {str(i) for i in got if i is not None}
        expected[doc_id, len(words), len(hit), tuple(sorted(names))] += 1
    got = Counter()
    for row in found.collect():
        f = row["found"]
        got[row["doc_id"], f["n_words"], sum(h["last"] - h["first"] for h in f["hits"]), tuple(f["items"])] += 1
        if not f["hits"]:
            assert f["clean_text"] == row["text"]
    assert got == expected


def test_similar_documents_against_all_pairs(spark):
    rng = random.Random(5)
    base = text(rng, 12).split()
    near = []
    for k in range(60):  # copies of one text with some words changed
        words = list(base)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = f"changed{rng.randrange(999)}"
        near.append((100 + k, " ".join(words)))
    rows = [*near, (1, None), (2, ""), (3, "?!"), (4, "one two"), (5, "One, two"), (5, "One, two"), (None, text(rng, 5)), (None, text(rng, 5))]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    found = ngram_join.join_similar(made, block_rows=16).collect()
    words = [shingles.folded(t) for _, t in rows]
    sets = [set(shingles.shingles(w, 5).tolist()) for w in words]
    links, parent = [0] * len(rows), list(range(len(rows)))
    top = lambda k: k if parent[k] == k else top(parent[k])
    for i in range(len(rows)):
        for j in range(i):
            equal = words[i] == words[j] and (words[i] or (rows[i][1] or "") == (rows[j][1] or ""))
            if equal or sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                parent[max(top(i), top(j))] = min(top(i), top(j))
    least = lambda k: min((rows[j][0] for j in range(len(rows)) if top(j) == top(k) and rows[j][0] is not None), default=None)
    expected = Counter((rows[k][0], least(k), links[k]) for k in range(len(rows)))
    assert Counter((r["doc_id"], r["class_id"], r["n_links"]) for r in found) == expected
    kept = ngram_join.keep_first(made.withColumns({"class_id": F.lit(0), "_id": F.lit(2), "row": F.lit(3)}))
    assert kept.columns == ["doc_id", "text", "class_id", "_id", "row"]
    assert kept.select("class_id", "_id", "row").distinct().collect() == [(0, 2, 3)]
    assert kept.count() == len({top(k) for k in range(len(rows))})


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7)]
    found = components.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{k: 1 for k in range(1, 31)}, **{k: 100 for k in range(100, 130)}}


def test_repeated_passages_stay_in_the_first_document(spark):
    rng = random.Random(9)
    passage, other = text(rng, 8), text(rng, 9)
    own = [text(rng, 6) for _ in range(5)]
    rows = [(3, f"{own[0]} {passage}\n{own[1]}"), (1, f"{own[2]} {passage} {own[3]}"), (2, other), (9, other), (5, None), (6, ""), (7, own[4]), (None, passage)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    made = made.withColumns({"place": F.lit(1), "_id": F.lit(2), "_text": F.lit("x"), "removed": F.lit(3)})
    cut = sentence_spans.remove_repeats(made)
    assert cut.columns == ["doc_id", "text", "place", "_id", "_text", "removed", "removed_"]
    assert cut.select("place", "_id", "_text", "removed").distinct().collect() == [(1, 2, "x", 3)]
    found = {r["doc_id"]: r for r in cut.collect()}
    assert len(found) == len(rows)
    assert found[1]["text"] == rows[1][1] and found[1]["removed_"] is None
    assert found[3]["text"].replace("\n", " ").split() == f"{own[0]} {own[1]}".split()
    assert found[2]["text"] == other and found[9]["text"] == "" and found[None]["text"] == ""
    assert found[5]["text"] is None and found[6]["text"] == "" and found[7]["text"] == own[4]


def test_repeats_against_all_pairs_of_runs():
    rng = random.Random(12)
    shared = [sentence(rng, rng.randint(4, 60)) for _ in range(30)]
    texts = [" ".join(rng.choice(shared) for _ in range(rng.randint(1, 12))) + rng.choice(["", "\n", "  Ünd so."]) for _ in range(40)]
    found = []
    for x in texts:
        hashes, first, end = sentence_spans.runs(x, 25)
        found += [(h, tuple(decontaminate.words_of(x.encode()[a:b].decode()))) for h, a, b in zip(hashes, first, end, strict=True)]
    assert all(len(words) >= 25 for _, words in found)
    assert len(found) > len({h for h, _ in found}) == len({w for _, w in found}) == len(set(found))


def test_added_columns_make_way_for_given_ones(spark):
    given = {"found": F.lit(1), "licenses": F.lit(2)}
    made = spark.createDataFrame([(1, "Released under the MIT License."), (2, None)], "doc_id long, text string").withColumns(given)
    items = spark.createDataFrame([(7, "the mit license")], "item_id long, text string")
    row = decontaminate.find_passages(made, items).orderBy("doc_id").first()
    assert (row["found"], row["licenses"], row["found_"]["items"]) == (1, 2, ["7"])
    row = license_scan.scan(made).orderBy("doc_id").first()
    assert (row["found"], row["licenses"], row["licenses_"][0]["license"]) == (1, 2, "MIT")
    page = html_text.extract(spark.createDataFrame([("x", "<p>a")], "text string, html string")).first()
    assert page.asDict() == {"text": "x", "text_": "a"}


def test_passages_are_found_over_many_blocks_of_items(spark, docs, rows):
    rng = random.Random(8)
    items = [(k, " ".join(rows[12 + k % 30][1].split()[2:9])) for k in range(60)] + [(99, text(rng, 3))]
    items = spark.createDataFrame(items, "item_id long, text string")
    whole, parts = (decontaminate.find_passages(docs, items, 5, n).select("doc_id", "found.*") for n in (10**6, 300))
    assert whole.filter("size(hits) > 0").count() > 20
    assert whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(11)
    rows, labels = [], []
    for k in range(600):
        words = text(rng, rng.randint(2, 12)).split()
        toxic = k % 5 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["numbskull", "dimwit", "nitwits"]))
        rows.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
    made = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.fit(made, known.filter("doc_id % 4 != 2 or doc_id is null"))
    scores = {r[0]: r[1] for r in made.select("doc_id", toxicity.probability(model, F.col("text"))).collect()}
    held_out = [k for k in range(600) if k % 4 == 2]
    assert sum((scores[k] >= 0.3) == (k % 5 == 0) for k in held_out) >= 0.97 * len(held_out)
    assert scores[900] == scores[901] < 0.3
    spans = toxicity.passages(made, model).collect()
    assert {r["doc_id"] for r in spans} <= {k for k in range(0, 600, 5)}
    assert toxicity.fit(made, known.filter("toxic = 0")).probability("dimwit") < 0.3


def test_segments_are_the_maximal_ones():
    model = toxicity.Model(weights={"bad": 2.0, "worse": 3.0}, step=-1.0)
    assert model.segments("bad x x x worse bad x bad") == (8, [(2.0, 0, 1), (6.0, 4, 8)])
    assert model.segments(None) == (0, [])


def test_words_keep_their_combining_marks():
    model = toxicity.Model(weights={"मूर्ख": 2.0}, step=-1.0)
    assert model.segments("वह मूर्ख है") == (3, [(2.0, 1, 2)])


def test_fingerprints_follow_the_order_of_ids(spark, docs, rows):
    found = syncmers.compare_with_next(docs).collect()
    ordered = nulls_first([(i, x or "") for i, x in rows])
    following = ordered[1:] + ordered[:1]
    edited = [syncmers.with_next_half(a[1], b[1]) for a, b in zip(ordered, following, strict=True)]
    expected = Counter((a[0], len(a[1]), hashlib.sha256(e.encode()).hexdigest()) for a, e in zip(ordered, edited, strict=True))
    assert Counter((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in found) == expected
    long = [r for r in found if r["n_chars"] > 400]
    assert np.mean([r["shared_edited"] for r in long]) > 0.3
    assert all(0 <= r[c] <= 1 for r in found for c in ("near_edited", "near_next", "shared_edited", "shared_next"))
    stored = lambda text: np.frombuffer(bytes.fromhex(text), ">u4").astype(np.uint32)
    for r in found:  # what the stored fingerprints say by themselves
        assert r["near_edited"] == syncmers.resemblance(stored(r["fingerprint"]), stored(r["edited_fingerprint"]))


def test_syncmers_do_not_depend_on_their_surroundings():
    rng = random.Random(2)
    passage = text(rng, 20)
    at, hashes = syncmers.anchors(syncmers.codes_of(passage))
    moved, other = syncmers.anchors(syncmers.codes_of("Something before. " + passage + " And after."))
    shifted = dict(zip(moved.tolist(), other.tolist(), strict=True))
    assert all(shifted[a + 18] == h for a, h in zip(at.tolist(), hashes.tolist(), strict=True))


def test_shared_passages_are_located_in_long_texts():
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz "
    a, b = ("".join(rng.choices(letters, k=60000)) for _ in range(2))
    b = b[:9000] + "[" + a[31000:31400] + "]" + b[9000:]
    found = zip(*syncmers.stretches(syncmers.Anchored(a), syncmers.Anchored(b)), strict=True)
    assert (31000, 9001, 400) in [tuple(int(x) for x in row) for row in found]
    alike = lambda x, y: syncmers.likeness(syncmers.Anchored(x), syncmers.Anchored(y))
    assert alike(a, a) == alike("ha " * 300, "ha " * 300) == alike("", "") == 1
    assert alike(a, "") == 0
    assert alike(a, a[:30000]) == pytest.approx(2 / 3, abs=0.001)
    assert alike("So: " + "ha " * 300, "ha " * 300) > 0.98
    assert alike(a[:500], a[:500] * 9) == alike(a[:500] * 9, a[:500]) == pytest.approx(0.2, abs=0.01)


def test_likeness_does_not_jump_with_length():
    x = text(random.Random(6), 20)
    alike = lambda x, y: syncmers.likeness(syncmers.Anchored(x), syncmers.Anchored(y))
    for n in (3, 4, 11, 12, 119, 120):
        assert alike(x[:n], x[: n + 1]) == pytest.approx(2 * n / (2 * n + 1))
    assert alike(x[:149], x[:75] + "-" * 11) > 0.6
    sketches = [set(syncmers.Anchored(x[:n]).sketch().tolist()) for n in (119, 121)]
    assert sketches[0] <= sketches[1]


PAGE = """<html><head><title>Site</title></head><body class="has-sidebar"><header>Site name</header>
<div class="cookie-notice">We use cookies</div><div id=content><h1>The &eacute;t&eacute;</h1>
<p>The quick fox jumps over the <b>dog</b> and it is not the end of the story for the fox.<p>Short   one.</p>
<form>Mail <input name=x></form><ul class=related><li><a href=x>More</a></ul><script>var x = "</p>";</script>
<p>The other one goes on with the text that it has to have for the test of this, 1 &lt; 2.</p></div>
<section id="comments"><article class="comment">I like it, the best of all that I have read in the year.</article></section>
<footer>&copy; Site</footer></body></html>"""


def test_main_text_of_pages(spark):
    expected = (
        "The été\nThe quick fox jumps over the dog and it is not the end of the story for the fox.\nShort one.\n"
        "The other one goes on with the text that it has to have for the test of this, 1 < 2."
    )
    rows = [(1, PAGE), (2, None), (3, ""), (4, "plain &amp; simple"), (5, "<article><p>a<br>b<p>c</article><footer>d</footer>"), (6, "<")]
    found = html_text.extract(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {1: expected, 2: "", 3: "", 4: "plain & simple", 5: "a b\nc", 6: "<"}


STORY = "The court has said that it is for the town to say how the old bridge is to be used by all of the people. "


def test_names_do_not_reject_articles():
    story = (STORY * 3).strip()
    short = "<p>The rule is new.</p>"
    assert html_text.main_text(f'<nav>Top</nav><article class="post category-legal">{short}</article>') == "The rule is new."
    for name in ("layout sidebar-right", "post tag-search"):
        page = f'<nav>Top</nav><div class="{name}"><p>{story}</p>{short}<div class="ad">Buy it.</div><p>{story}</p></div>'
        assert html_text.main_text(page) == f"{story}\nThe rule is new.\n{story}"
    assert html_text.main_text(f'<p class="promo">Buy it.<p>{story}<form><p>{story}</form>') == f"{story}\n{story}"


def test_notices_and_comments_go_and_linked_paragraphs_stay():
    story = (STORY * 3).strip()
    article = f"<article><h1>Bridge</h1><p>{story}</p><p><a href=x>Read the full report of the town here</a>.</p><p>{story}</p></article>"
    for name in ('class="cookie-banner"', 'id="comments"'):
        page = f"<body>{article}<div {name}><p>{story}</p></div></body>"
        assert html_text.main_text(page) == f"Bridge\n{story}\nRead the full report of the town here.\n{story}"


def test_article_elements_are_only_one_feature():
    story = STORY.strip()
    cards = "".join(f'<article class="card"><h2><a href=x>Part {k}</a></h2><a href=x>Read on</a></article>' for k in range(3))
    assert html_text.main_text(f"<div><h1>Bridge</h1><p>{story}</p><p>{story}</p></div>{cards}") == f"Bridge\n{story}\n{story}"
    links = "<h2>More</h2><ul>" + "<li><a href=x>Another story of the town and its old bridge</a>" * 5 + "</ul>"
    assert html_text.main_text(f"<main><h1>Bridge</h1><p>{story}</p><p>Short.</p>{links}</main>") == f"Bridge\n{story}\nShort."
    lines = "".join(f"<p>Line {k} sings</p>" for k in range(9))
    assert html_text.main_text(f"<main>{links}{lines}{links}</main>").count("sings") == 9


def test_license_notices(spark):
    mit = license_scan.TEMPLATES["MIT"][-1]
    changed = mit.replace("free of charge", "gratis").replace("substantial portions", "large parts")
    rows = [
        (1, "Some words. Licensed under the Apache License, Version 2.0. More."),
        (2, f"Größe first.\n{changed}\nThe end"),
        (3, "The license of the software is not known to any person."),
        (4, None),
        (5, "Released under the MIT License. Licensed under CC BY-NC 4.0."),
    ]
    found = license_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    names = {r["doc_id"]: [m["license"] for m in r["licenses"]] for r in found}
    assert names == {1: ["Apache-2.0"], 2: ["MIT"], 3: [], 4: [], 5: ["MIT", "CC-BY-NC"]}
    match = next(r for r in found if r["doc_id"] == 2)["licenses"][0]
    assert 0.9 < match["coverage"] < 1
    assert rows[1][1].encode()[match["first"] : match["end"]].decode() == changed.rstrip(".")


def test_qualified_licenses_are_not_taken_for_looser_ones():
    scanner = license_scan.Scanner(license_scan.TEMPLATES, 0.8, 8)
    names = lambda x: [m["license"] for m in scanner.scan(f"Some text before. {x}. And some after.")]
    for license, templates in license_scan.TEMPLATES.items():
        for notice in templates:
            assert names(notice) == [license], notice
    assert names("Licensed under CC BY-ND 4.0") == ["CC-BY-ND"]
    assert names("Licensed under CC BY-NC-SA 3.0") == ["CC-BY-NC-SA"]
    assert names("Released under the BSD License") == ["BSD"]
    assert names("Released under the Sunflower License") == []
    assert scanner.scan("Licensed under CC BY-XY 4.0")[0]["coverage"] < 1


def test_archives_round_trip_and_lookup(spark):
    rows = [(k, f"http://www.example.com/{k % 7}?q={k}", f"<p>{k % 9}</p>é" * k) for k in range(40)]
    rows += [(50, "http://a.example.org:8080/x", rows[9][2]), (51, None, None), (52, "no url\nat all", ""), (None, "http://b/", "own")]
    folder = store.new_folder(spark, "test")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("offset", F.lit(1))
    warc.write_archives(pages, folder, "2020-01-31T12:00:00Z", max_bytes=500, block=5)
    found = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(rows)
    for page_id, url, html in rows:
        data, row = (html or "").encode(), found[page_id]
        last = max((r[0] for r in rows if (r[2] or "") == (html or "") and r[0] is not None), default=None)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), warc.digest_of(data))
        assert row["url"] == (url or "")
        assert (row["record_type"], row["refers_to"]) == (("response", None) if last == page_id else ("revisit", last))
    got = warc.lookup(spark, folder, "http://a.example.org:8080/x")
    assert [(r["page_id"], r["payload"]) for r in got] == [(50, rows[9][2].encode())]
    assert warc.lookup(spark, folder, "http://nowhere/") == []
    tasks = warc.read_archives(spark, folder, stretch_bytes=500).select(F.spark_partition_id().alias("task")).distinct()
    assert tasks.count() > 1


@needs_vocabulary
def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    folder = store.new_folder(spark, "test")
    token_files.write_token_files(none, folder, VOCABULARY)
    assert token_files.read_token_files(token_files.read_manifest(spark, folder)).count() == 0
    assert packing.pack_documents(none, VOCABULARY).count() == 0
    assert ngram_join.keep_first(none).count() == 0
    assert sentence_spans.remove_repeats(none).count() == 0
    assert decontaminate.find_passages(none, items).count() == 0
    assert syncmers.compare_with_next(none).count() == 0
    assert license_scan.scan(none).count() == 0
    assert none.select(toxicity.probability(toxicity.fit(none, labels), F.col("text"))).count() == 0
    folder = store.new_folder(spark, "test")
    warc.write_archives(none.selectExpr("doc_id page_id", "text url", "text html"), folder, "2020-01-31T12:00:00Z")
    assert warc.read_archives(spark, folder).count() == 0
