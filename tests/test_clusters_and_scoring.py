"""Identity clusters against a brute-force reading, and the match model on held-out links."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from vacantia.plans.clusters import owner_identity_clusters
from vacantia.plans.scoring import FEATURES, apply_model, fit_em
from vacantia.sources.readers import conform_source

# Owner rows made up for the test: a chain A~B~C where A and C are not alike,
# repeated rows, blank and literal-wildcard names, and an unparseable date.
ROWS = [
    ("X1", "01", "DUPONT", "JEAN", "01/02/1950"),
    ("X2", "01", "DUPONT-MARTIN", "JEAN", "01/02/1950"),
    ("X3", "01", "MARTIN", "JEAN PAUL", "01/02/1950"),
    ("X3", "02", "DUPONT-MARTIN", "JEAN PAUL", "01/02/1950"),
    ("X4", "01", "dupont ", "jean", "1/2/1950"),
    ("X5", "01", "DUPONT", "JEAN", "02/02/1950"),
    ("X6", "01", "", "JEAN", "01/02/1950"),
    ("X7", "01", "D_PONT", "JEAN", "01/02/1950"),
    ("X8", "01", "DUPONT", "JEAN", "31/02/1950"),
    ("X9", "01", "LI", "AN", "03/03/1960"),
    ("X9", "02", "LI", "ANNE", "03/03/1960"),
    ("Y1", "01", "LI", "ANNE", "03/03/1960"),
]


def brute_force(rows):
    from vacantia.functions.names import space_characters
    spaces = space_characters()

    def norm(s):
        return s.strip(spaces).upper()

    def parse(s):
        try:
            d, m, y = s.strip(spaces).split("/")
            if len(y) != 4:
                return None
            return datetime(int(y), int(m), int(d)).date()
        except ValueError:
            return None

    nodes = sorted({r for r in rows if parse(r[4]) and norm(r[2]) and norm(r[3])})
    parent = list(range(len(nodes)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, a in enumerate(nodes):
        for j, b in enumerate(nodes):
            sa, sb, ga, gb = norm(a[2]), norm(b[2]), norm(a[3]), norm(b[3])
            if parse(a[4]) == parse(b[4]) and (sa in sb or sb in sa) and (ga in gb or gb in ga):
                parent[find(i)] = find(j)
    comps = {}
    for i, n in enumerate(nodes):
        comps.setdefault(find(i), []).append(n)
    out = Counter()
    for members in comps.values():
        cid = min(f"{m[0]}/{m[1]}" for m in members)
        accounts = len({m[0] for m in members})
        for m in members:
            out[(*m, cid, len(members), accounts)] += 1
    return out


def test_clusters_match_brute_force(spark):
    df = conform_source(spark.createDataFrame(
        ROWS, "id_dnupro string, dnulp string, dnomlp string, dprnlp string, jdatnss string"), "owners")
    got = Counter(tuple(r) for r in owner_identity_clusters(df).collect())
    assert got == brute_force(ROWS)


def test_only_linked_persons_are_labelled(spark, checkpointed):
    """Made-up persons without a likeness to anyone: no round of labels stores them."""
    rows = [(f"A{i}", "01", f"NAME{i:05}", "JEAN", "01/02/1950") for i in range(3_000)]
    df = conform_source(spark.createDataFrame(
        rows, "id_dnupro string, dnulp string, dnomlp string, dprnlp string, jdatnss string"), "owners")
    assert owner_identity_clusters(df).where("cluster_size = 1 and accounts = 1").count() == len(rows)
    assert checkpointed() < 10 * len(rows)


def test_match_model_separates_held_out_links(spark):
    # Comparison vectors made up for the test: true links mostly agree on every
    # piece of evidence, namesakes mostly disagree on birthplace, sex and claims.
    import random
    rnd = random.Random(7)
    data = []
    for i in range(4000):
        true = rnd.random() < 0.7
        probs = (0.95, 0.9, 0.97, 0.9, 0.98, 0.95) if true else (0.6, 0.3, 0.5, 0.05, 0.5, 0.3)
        data.append((i, int(true), *[int(rnd.random() < p) for p in probs]))
    cols = "id long, truth int, " + ", ".join(f"{f} int" for f in FEATURES)
    df = spark.createDataFrame(data, cols)
    train, held_out = df.where(F.col("id") % 4 != 0), df.where(F.col("id") % 4 == 0)
    params = fit_em(train.drop("truth"))
    scored = apply_model(held_out, params)
    correct = scored.where((F.col("match_probability") > 0.5) == (F.col("truth") == 1)).count()
    assert correct / held_out.count() > 0.9
    assert params["m_same_birthplace"] > params["u_same_birthplace"]


def test_label_propagation_settles_long_chains_quickly(spark):
    from vacantia.plans.clusters import propagate_min_labels
    n = 500
    # A path graph whose least label sits at the far end: vertex i carries label (n - i).
    labels = spark.createDataFrame(
        [(i, (f"{n - i:05d}", i)) for i in range(n)], "cls int, label struct<_least: string, cls: int>"
    )
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [(i + 1, i) for i in range(n - 1)],
                                  "a int, b int")
    out = propagate_min_labels(labels, edges)
    assert {r["label"]["_least"] for r in out.collect()} == {f"{1:05d}"}
