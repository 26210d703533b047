"""Near-duplicates, boilerplate lines and SpotSigs against plain Python."""

import random

import xxhash
from pyspark.sql import functions as F

from eventlens.llm import line_dedup, simhash, spotsigs
from eventlens.operators import components

WORDS = "amber brook cedar delta ember field grove harbor island juniper kettle lantern".split()


def brute_components(numbers, linked):
    root = {n: n for n in numbers}
    changed = True
    while changed:
        changed = False
        for a in numbers:
            for b in numbers:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "Ab cd  EF\ngh ab"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("ab cd ef", "cd ef gh", "ef gh ab")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(text) % (1 << 64) == want
    assert simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("a B") % (1 << 64) == xxhash.xxh64_intdigest("a b", 42)


def test_links_find_the_same_components_pair_by_pair_and_in_crowds(spark):
    rng = random.Random(5)
    fps = set()
    for _ in range(12):
        fp = rng.getrandbits(63)
        for _ in range(15):
            fps.add(fp)
            fp ^= 1 << rng.randrange(63)
            if rng.random() < 0.5:
                fp ^= 1 << rng.randrange(63)
    frame = spark.createDataFrame([(f,) for f in fps], "fp long")
    for bits in (1, 2, 3):
        want = brute_components(sorted(fps), lambda a, b: (a ^ b).bit_count() <= bits)
        for crowd in (2, 64):
            links = simhash.fingerprint_links(frame, bits, crowd)
            assert all((r[0] ^ r[1]).bit_count() <= 2 * bits for r in links.collect())
            found = {r.node: r.root for r in components.connected_components(links).collect()}
            assert {f: found.get(f, f) for f in fps} == want


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components.connected_components(chain).collect()} == {0}
    assert components.connected_components(chain.limit(0)).count() == 0


def test_groups_of_odd_documents(odd_docs):
    rows = simhash.near_duplicate_groups(odd_docs.withColumnRenamed("lang", "fp")).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 11 and groups[2] == groups[3] == 1 and groups[5] == 4 and groups[10] == 10
    kept = simhash.one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns and {1, 4} <= {r.doc_id for r in kept.collect()} and not {2, 3, 5} & {r.doc_id for r in kept.collect()}
    assert simhash.near_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_lines_on_many_sites_go_but_for_the_first(make_docs):
    license_line = "Made-up licence line"
    docs = make_docs([
        (1, f"first\n{license_line}", "a"), (2, f"second\n {license_line} \nsecond end", "b"), (3, license_line, "c"), (4, f"fourth\n{license_line}", None),
        (5, "twice\nfifth", "a"), (6, "twice\nsixth", "b"), (7, "twice\nseventh", "b"), (8, None, "a"), (9, "\n\n", "a"), (10, "\n\n", "b"), (11, "\n\n", "c"),
    ])
    rows = {r.doc_id: r for r in line_dedup.clean_lines(docs.withColumnRenamed("lang", "site")).collect()}
    assert {i: r.text for i, r in rows.items()} == {
        1: f"first\n{license_line}", 2: "second\nsecond end", 3: "", 4: "fourth", 5: "twice\nfifth", 6: "twice\nsixth", 7: "twice\nseventh", 8: None, 9: "\n\n", 10: "\n\n", 11: "\n\n",
    }
    assert (rows[2].n_lines, rows[2].n_removed, rows[8].n_lines) == (3, 1, 0)
    kept = line_dedup.clean_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 4, 5, 6, 7, 8, 9, 10, 11}
    assert line_dedup.clean_lines(docs.limit(0)).count() == 0


def test_lines_on_a_hundred_sites(make_docs):
    docs = make_docs([(i, f"own {i}\nshared by all\nhalf {i % 2}", f"s{i % 100}") for i in range(300)])
    left = {r.doc_id: r.text for r in line_dedup.clean_lines(docs, min_sites=60).collect()}
    assert left[0] == "own 0\nshared by all\nhalf 0" and all(left[i] == f"own {i}\nhalf {i % 2}" for i in range(1, 300))


def test_line_removal_equals_a_plain_version(make_docs):
    rng = random.Random(11)
    lines = [f"made-up line {i}" for i in range(25)] + ["", "  ", "é\u3000"]
    # The first line is in every document, and so on every site.
    rows = [(i, "\n".join(["same everywhere", *rng.choices(lines, k=rng.randrange(6))]), rng.choice(["a", "b", "c", "d", None])) for i in range(60)]
    trimmed = lambda line: line.strip(line_dedup.WHITE_SPACE)
    sites, first = {}, {}
    for i, text, site in rows:
        for k, line in enumerate(map(trimmed, text.split("\n"))):
            sites.setdefault(line, set()).add(site)
            first.setdefault(line, (i, k))
    for least in (3, 5):
        stays = lambda i, k, line: not line or len(sites[line]) < least or first[line] == (i, k)
        want = {i: "\n".join(line for k, line in enumerate(text.split("\n")) if stays(i, k, trimmed(line))) for i, text, _ in rows}
        assert {r.doc_id: r.text for r in line_dedup.clean_lines(make_docs(rows), min_sites=least).collect()} == want


def test_spot_signatures(spark, odd_docs):
    rng = random.Random(3)
    text = " ".join(f"the {rng.choice(WORDS)} {rng.choice(WORDS)} {rng.choice(WORDS)}" for _ in range(80))
    pairs = spark.createDataFrame([
        ("The cat, sat down. Is this the end?", "the CAT sat down is this the end"), ("no anchor here", "no anchor there"), ("", None), ("", "the cat"), (text, text + " and so on"), (text, "the cat"),
    ], "a string, b string")
    a, b = spotsigs.signatures("a"), spotsigs.signatures("b")
    found = [r.like for r in pairs.select(spotsigs.likeness(a, b).alias("like")).collect()]
    assert found[:4] == [1.0, 0.0, 1.0, 0.0] and 0.95 < found[4] < 1 and found[5] == 0.0
    want = [r.h for r in spark.sql("SELECT hash('the', 'cat sat') h UNION ALL SELECT hash('is', 'this end') UNION ALL SELECT hash('the', 'end ')").collect()]
    assert pairs.limit(1).select(a.alias("s")).first().s == sorted(want)
    plain = " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(80))
    edited = " ".join(plain.split()[:60]) + " the end is near and so on"
    assert 0.4 < spark.createDataFrame([(plain, edited)], "a string, b string").select(spotsigs.likeness(a, b)).first()[0] < 1
    prints = odd_docs.select("doc_id", spotsigs.fingerprint(spotsigs.signatures("text")).alias("f")).collect()
    by_id = {r.doc_id: r.f for r in prints}
    assert by_id[1] == by_id[2] == by_id[3] == "" and by_id[4] == by_id[5] and len(by_id[4]) == 8
