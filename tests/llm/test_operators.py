"""The corpus operators on small rows made up for the test, personal data and credentials included."""

from __future__ import annotations

import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from shopbeat.llm import licenses
from shopbeat.llm.components import connected_groups
from shopbeat.llm.decontamination import benchmark_matches, remove_contaminated, words_hit
from shopbeat.llm.html_text import fit_page_model
from shopbeat.llm.licenses import KNOWN, scan_licenses
from shopbeat.llm.line_dedup import _simhash_blocks, remove_repeated_lines
from shopbeat.llm.minhash_dedup import _shingle_counts, near_duplicate_groups
from shopbeat.llm.mixing import mix_plan, mix_sources, share_targets
from shopbeat.llm.pii import find_personal_data
from shopbeat.llm.quality_rules import FittedRules, fit_rules, judge

DOC = "doc_id long, text string"


def words(*numbers):
    return " ".join(f"w{n}" for n in numbers)


def test_groups_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 120)] + [(7, 7), (None, 3)]
    found = {r["id"]: r["group"] for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 0 for n in range(41)} | {n: 100 for n in range(100, 120)}


def test_near_duplicates(spark):
    base = list(range(200))
    docs = [(1, words(*base)), (2, words(*base)), (3, words(*base[:195])), (4, words(*range(500, 700))), (5, None), (6, ""), (7, "hi"), (8, "Hi!")]
    found = {r["doc_id"]: r["group"] for r in near_duplicate_groups(spark.createDataFrame(docs, DOC)).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7}


def test_every_shingle_is_counted(spark):
    sets = [np.random.default_rng(n).integers(0, 1 << 32, 300_000, np.uint32) for n in range(20)]
    found = _shingle_counts(spark.createDataFrame([(n, s.tobytes()) for n, s in enumerate(sets)], "doc_id long, shingles binary"))
    assert (found == np.bincount(np.concatenate(sets) >> 16, minlength=1 << 16)).all()


def test_near_duplicates_within_a_template(spark):
    # every text shares 264 words with all others, which is enough only for the two with the fewest words of their own
    docs = [(n, words(*range(264), *range(1000 * n, 1000 * n + (28 if n in (300, 700) else 40)))) for n in range(1, 1000)]
    found = near_duplicate_groups(spark.createDataFrame(docs, DOC)).where("doc_id != group").collect()
    assert [tuple(r) for r in found] == [(700, 300)]


def test_near_duplicates_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    docs = [(n, words(*range(n % 5 * 100, n % 5 * 100 + 50), n)) for n in range(20)]
    groups = near_duplicate_groups(spark.createDataFrame(docs, DOC))
    ends = time.monotonic() + 20  # executors delete them a little later
    while (left := shuffled() - before) and time.monotonic() < ends:
        time.sleep(0.2)
    assert not left
    assert {r["doc_id"]: r["group"] for r in groups.collect()} == {n: n % 5 for n in range(20)}


def test_near_duplicates_equal_comparing_all_pairs(spark):
    rng = random.Random(8)
    texts = []
    for family in range(12):
        base = [f"w{rng.randint(0, 3000)}" for _ in range(rng.choice([12, 60, 400, 3000]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 30))):
                copy[rng.randrange(len(copy))] = f"w{rng.randint(0, 3000)}"
            texts.append(copy)
    shingles = [Counter(tuple(t[i:i + 5]) for i in range(len(t) - 4)) for t in texts]
    group = list(range(len(texts)))
    for a, left in enumerate(shingles):
        for b in range(a):
            if (left & shingles[b]).total() >= 0.8 * (left | shingles[b]).total() and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], DOC)
    assert {r["doc_id"]: r["group"] for r in near_duplicate_groups(docs).collect()} == dict(enumerate(group))


def test_benchmark_passages(spark):
    bench = spark.createDataFrame([(1, words(*range(30))), (2, "short item"), (3, None), (None, words(*range(60, 75)))], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x " + words(*range(5, 17)).upper() + " y"), (2, words(*range(9))), (3, "a Short, ITEM!"), (4, None)], DOC)
    for block in (1 << 20, 1):
        found = benchmark_matches(docs, bench, block_bytes=max(block, 100))
        got = {r[0]: (r[1], sorted(m["item_id"] for m in r[2])) for r in found.select("doc_id", words_hit(), "matches").collect()}
        assert got == {1: (12, ["1"]), 2: (0, []), 3: (2, ["2"]), 4: (0, [])}
    assert sorted(r["doc_id"] for r in remove_contaminated(docs, bench).collect()) == [2, 4]


def test_personal_data(spark):
    text = "é😀 a@b.co, 10.0.0.256 10.0.0.1; 4111 1111 1111 1111 and 4111 1111 1111 1112; iban GB82 WEST 1234 5698 7654 32"
    docs = [(1, text), (2, None), (3, "x" * 100_000), (4, "1" * 100_000), (5, "123-45-6789"), (6, "my ssn: 123-45-6789"),
            (7, "IBAN DE89370400440532013000 BIC COBADEFFXXX, FR14 2004 1010 0505 0001 3M02 606 PARIS, DE89370400440532013001")]
    found = {r["doc_id"]: [(e["kind"], e["match"]) for e in r["entities"]] for r in find_personal_data(spark.createDataFrame(docs, DOC)).collect()}
    assert found[1] == [("email", "a@b.co"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert [match for _, match in found[7]] == ["DE89370400440532013000", "FR14 2004 1010 0505 0001 3M02 606"]
    assert found[2] == found[3] == found[4] == found[5] == [] and found[6] == [("ssn", "123-45-6789")]


def test_quality_rules(spark):
    good = [(n, words(*range(n, n + 60)), "en") for n in range(3000)]
    bad = [(n, " ".join(f"#%&*{m}$$" for m in range(n, n + 60)), "en") for n in range(3000, 3100)]
    docs = spark.createDataFrame([*good, *bad, (9000, None, None), (9001, "a b", "en")], DOC + ", lang string")
    labels = spark.createDataFrame([(n, 1) for n in range(2600)] + [(9999, None)], "doc_id long, quality int")
    judged = judge(docs, fit_rules(docs, labels))
    kept = {r["doc_id"] for r in judged.where("kept").collect()}
    assert kept == set(range(3000))
    assert fit_rules(docs, labels.limit(50)) == FittedRules({})


def test_repeated_lines(spark):
    long = words(*range(60))
    docs = [(1, f"{long}\nHello"), (2, f"hello!\n\n--\n{long}x\nnew"), (3, None), (4, ""), (5, "Hello\nHello")]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark.createDataFrame(docs, DOC)).collect()}
    assert found[1] == f"{long}\nHello" and found[3] is None and found[4] == "" and found[5] == ""
    assert found[2].startswith("\n--") and found[2].endswith("new")


def test_lines_with_one_changed_word(spark):
    draw = random.Random(5)
    lines = [["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(n)] for n in range(10, 51) for _ in range(3)]
    changed = [[*line[:at], "12345", *line[at + 1 :]] for line in lines for at in [draw.randrange(len(line))]]
    docs = [(n, " ".join(line)) for n, line in enumerate(lines + changed)]
    docs += [(1000, "春眠不覚暁処処聞啼鳥夜来風雨声花落知多少"), (1001, "春眠不覚暁処処聞啼鳥夜来風雨音花落知多少")]
    found = remove_repeated_lines(spark.createDataFrame(docs, DOC)).where("n_lines_removed = 1").collect()
    assert {r["doc_id"] for r in found} == {*range(len(lines), 2 * len(lines)), 1001}


def test_lines_of_several_parts(spark):
    long = words(*range(3000))
    docs = [(1, long), (2, long.replace("w2999", "w2998")), (3, words(*range(5000, 8000)))]
    forms = spark.createDataFrame(docs, "id long, form string")
    found = {r["id"]: r for r in _simhash_blocks(forms).collect()}
    for n, text in docs:
        seeds = spark.createDataFrame([(w,) for w in text.split()], "word string").select(F.xxhash64("word").alias("h0"))
        hashes = seeds.select("h0", F.xxhash64("h0").alias("h1")).collect()
        ones = [[sum(r[k] >> bit & 1 for r in hashes) * 2 > 3000 for bit in range(60)] for k in range(2)]
        # a block holds thirty neighbouring bits of one hash
        assert found[n]["blocks"] == [sum(x << b for b, x in enumerate(one[at : at + 30])) for one in ones for at in (0, 30)]
        assert (found[n]["words"], found[n]["length"]) == (3000, len(text))


def test_targets_and_mix(spark):
    assert share_targets([10, 100, 0], [3, 1, 2], 60, 2) == [20.0, 40.0, 0.0]
    docs = [(n, words(*range(n % 50)), None if n % 7 == 0 else f"s{n % 3}") for n in range(400)]
    docs = spark.createDataFrame(docs, DOC + ", source string")
    plan = mix_plan(docs, shard_words=1000, block_words=50)
    rows = plan.groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r["target"] - r["taken"]) <= 25 for r in rows)  # half of the longest text
    assert plan.where("taken not in (0, size, 2 * size)").isEmpty()
    mixed = mix_sources(docs, shard_words=1000, block_words=50)
    size = mixed.select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert size == plan.agg(F.sum("taken")).first()[0] and mixed.where("shard is null").isEmpty()
    assert mixed.join(docs, ["doc_id", "text"], "left_anti").isEmpty()


def test_licenses(spark):
    mit = KNOWN[0][1].upper().replace("LICENSE\n", "LICENCE\n\nCopyright (c) 2019 Made Up Name\n\n")
    docs = [(1, mit), (2, None), (3, "x\n\nALL  rights reserved"), (4, "")]
    found = {r["doc_id"]: (r["text_license"], [tuple(n) for n in r["notices"]]) for r in scan_licenses(spark.createDataFrame(docs, DOC)).collect()}
    assert found == {1: ("MIT", []), 2: (None, []), 3: (None, [(2, "LicenseRef-reserved")]), 4: (None, [])}


def test_whole_license_texts(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    texts = {file.stem: file.read_text(encoding="utf-8") for file in folder.iterdir()}
    bsd = texts["BSD-3-Clause"].replace("of the University nor", "of the copyright holder nor").replace(
        "REGENTS AND", "COPYRIGHT HOLDERS AND").replace("REGENTS OR", "COPYRIGHT HOLDER OR")
    known = dict(reversed(KNOWN))
    cases = [*texts.items(), ("BSD-3-Clause", f"BSD 3-Clause License\n\n{bsd}"),
             ("BSD-2-Clause", bsd[: bsd.index("3. Neither")] + bsd[bsd.index("THIS SOFTWARE"):]),
             ("Apache-2.0", texts["Apache-2.0"].split("   END OF TERMS")[0]),
             ("GPL-3.0", texts["GPL-3.0"].replace("https:", "http:")),
             ("MIT", known["MIT"].removeprefix("MIT License\n")),
             ("ISC", f"ISC License\n\n{known['ISC']}"), ("0BSD", f"BSD Zero Clause License\n\n{known['0BSD']}")]
    docs = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(cases)], DOC)
    found = {r["doc_id"]: r["text_license"] for r in scan_licenses(docs).collect()}
    assert [found[n] for n in range(len(cases))] == [name for name, _ in cases]


def test_page_text():
    model = fit_page_model()
    page = ('<body><nav><ul><li><a>Home</a></ul></nav><div class="ad">Buy</div><article><h1>T &amp;&lt;</h1><p>one\n <b>tw</b>o<p>three'
            '<script>var t="</p>";</script></article><div class="comments"><p>no</div><footer>Legal</footer>')
    assert model.text(page) == "T &< one two three"
    assert model.text(None) == model.text("") == "" and model.text("plain") == "plain"


def test_page_text_with_links_buttons_and_tables():
    model = fit_page_model()
    story = "<p>Part of a story." * 4
    told = " ".join(["Part of a story."] * 4)
    menu = "<nav><ul><li><a>Home</a><li><a>News</a></ul></nav>"
    cases = {
        f"{menu}<article>{story}<p><a>All linked</a><h2>Sources</h2><ul><li><a>S1</a><li><a>S2</a></ul></article>": f"{told} All linked Sources S1 S2",
        f"{menu}<article><p>one<p><a>two</a><ul><li><a>S1</a></ul></article><footer>no</footer>": "one two S1",
        f"<article>{story}<button>Share this</button><p>end<form><label>Name</label><button>Go</button></form></article>": f"{told} end",
        "<table><tr><td><a>Home</a><td><a>News</a></tr><tr><td>A story in a table.</tr></table>": "A story in a table.",
        f"<div><a>Home</a> <a>News</a></div><div>{story}</div><div><a>Terms</a></div>": told,
        "<div><p>Just text</div>": "Just text",
        "1 < 2 and 3 > 2": "1 < 2 and 3 > 2",
        "<p title='x>one</p><p>two</p>": "one two",
        "<p>a<svg/>b</p><select><p>c": "a b c",
    }
    assert {page: model.text(f"<body>{page}") for page in cases} == cases


def test_malformed_pages_take_linear_time():
    model = fit_page_model()
    for piece in ("<script ", "<", "<!--", "<!", '<a ">" ', '<p class="', "</script  ", "class= <i>"):
        page = piece * (1_000_000 // len(piece))
        started = time.process_time()
        model.text(page)
        model.text(f"{page}'>")
        assert time.process_time() - started < 10, piece
