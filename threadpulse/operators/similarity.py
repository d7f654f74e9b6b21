"""Exact all-pairs cosine similarity and connected components of the resulting graph.

Pairs are found by prefix filtering (Bayardo, Ma and Srikant, 2007): terms are
ordered globally from rare to common, and each document is listed under those
terms only whose weight, with that of all more common ones, can exceed the
threshold.  Two similar documents meet at the rarest term they share.  Where
many documents hold that term, they meet at the two rarest terms they share, so
lists stay short although new titles use the same words; the result is exact.
Each candidate is checked where it is found, from the two documents' weights,
so only pairs above the threshold are ever moved or written.
Documents with identical vectors are collapsed first, so a title repeated by a
large share of threads cannot blow up candidate generation; their pairs are
added back at the end (they are part of the answer).

Components use min-label propagation with pointer jumping; each round's labels
are written out to cut lineage.  They need one link from each document to the
first of its identical vectors, not the pairs among those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadpulse.functions.text import tokenize
from threadpulse.operators.common import join_small, rank_in_order, stored
from threadpulse.operators.documents import current_captures

EPS = 1e-9
LIST_LIMIT = 5000  # documents of one key that one task compares with as many others
RARE_TERM = 300  # documents up to which a shared term is a key by itself


def title_weights(submissions: DataFrame) -> DataFrame:
    """(doc, term, weight): smooth TF-IDF of each distinct submission's current title, unit length."""
    docs = current_captures(submissions.select("id", "retrieved_on", "score", "title")).select(
        F.col("id").alias("doc"), tokenize(F.col("title")).alias("tokens"))
    n_docs = docs.count()
    tf = docs.select("doc", F.explode_outer("tokens").alias("term")).filter(F.col("term").isNotNull()).groupBy("doc", "term").agg(
        F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = df.select("term", "df", (F.log((F.lit(float(n_docs)) + 1) / (F.col("df") + 1)) + 1).alias("idf"))
    raw = tf.join(idf, "term").withColumn("__raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("__raw") * F.col("__raw")).over(Window.partitionBy("doc")))
    return raw.select("doc", "term", "df", (F.col("__raw") / norm).alias("w"))


def with_vectors(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``vector`` to a table with ``doc``: the document's weights by term, in the order of the terms."""
    vectors = weights.groupBy("doc").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("term", "w")))).alias("vector"))
    return documents.join(vectors, "doc")


def cosine_of(a: Column, b: Column) -> Column:
    """The cosine of two ``vector`` columns, term by term."""
    return F.aggregate(F.map_entries(a), F.lit(0.0), lambda total, e: total + e["value"] * F.coalesce(b[e["key"]], F.lit(0.0)))


def shared_term_keys(vectors: DataFrame, n_rare: int, threshold: float) -> DataFrame:
    """(doc, term, reach, vector): the keys under which a document meets all documents similar to it.

    Terms are numbered from rare to common.  The rarest term that two documents share is
    their key if it is one of the ``n_rare`` first; otherwise the two rarest are, or the
    only one.  ``vector`` has the weights of the key's terms and of all more common ones,
    ``reach`` is its norm, and keys whose reach is within the threshold are left out.
    """
    starts = vectors.select("doc", F.map_entries("vector").alias("__all")).select("doc", "__all", F.posexplode("__all").alias("__i", "__a"))
    later = starts.select("doc", "__a", F.slice("__all", F.col("__i") + 2, F.size("__all")).alias("__later"))
    rare = F.col("__a.key") < F.lit(n_rare)
    # Where the second term stands among the later ones; one place past their end stands for none.
    seconds = F.when(rare, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.size("__later") + 1))
    held = later.select("doc", "__a", "__later", F.explode(seconds).alias("__at")).select(
        "doc", "__a", F.slice("__later", F.col("__at"), F.size("__later")).alias("__rest"))
    parts = F.concat(F.array("__a"), F.col("__rest"))
    second = F.when(rare, F.lit(0)).otherwise(F.coalesce(F.get("__rest", F.lit(0))["key"] + 1, F.lit(0)))
    reach = F.sqrt(F.aggregate(parts, F.lit(0.0), lambda total, e: total + e["value"] * e["value"]))
    return held.select("doc", (F.col("__a.key").cast("long") * F.lit(1 << 32) + second).alias("term"), reach.alias("reach"),
                       F.map_from_entries(parts).alias("vector")).filter(F.col("reach") > F.lit(threshold - EPS))


def candidate_pairs(prefix: DataFrame, threshold: float, limit: int = LIST_LIMIT) -> DataFrame:
    """Distinct pairs (src, dst), src < dst, that share a key and can still exceed ``threshold``.

    ``prefix`` has doc, term (the key) and reach: the norm of the document's weights of that
    key and all more common terms.  At the rarest key that two documents share, their cosine
    is at most the product of the two reaches.  A key held by more than ``limit`` documents
    has its list cut into parts, and every two parts meet under a key of their own.
    With a column ``vector``, only pairs whose cosine does exceed the threshold are returned.
    """
    held = [c for c in prefix.columns if c == "vector"]
    long_lists = stored(prefix.groupBy("term").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > limit).select(
        "term", F.ceil(F.col("n") / limit).cast("int").alias("parts")), "long-lists")
    parts = F.coalesce("parts", F.lit(1))
    dealt = join_small(prefix, long_lists, "term", "left").select(
        "doc", "term", "reach", *held, F.pmod(F.xxhash64("doc"), parts).cast("int").alias("own"),
        F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    # Both sides of the join are the same rows in the same places, so they are shuffled once.
    placed = dealt.select("doc", "term", "reach", *held, "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).repartition(
        "term", "i", "j")
    a = placed.select("term", "i", "j", F.col("doc").alias("src"), F.col("reach").alias("ra"), F.col("own").alias("oa"), *[F.col(c).alias("va") for c in held])
    b = placed.select("term", "i", "j", F.col("doc").alias("dst"), F.col("reach").alias("rb"), F.col("own").alias("ob"), *[F.col(c).alias("vb") for c in held])
    near = (F.col("src") < F.col("dst")) & (F.col("ra") * F.col("rb") > F.lit(threshold - EPS))
    met = a.join(b, ["term", "i", "j"]).filter(near & ((F.col("oa") != F.col("ob")) | (F.col("i") == F.col("j"))))
    if held:
        # Generated, so that the planner leaves this costly step behind the join, for the pairs within the bound.
        met = met.select("src", "dst", F.explode_outer(F.array(cosine_of(F.col("va"), F.col("vb")))).alias("cosine")).filter(
            F.col("cosine") > F.lit(threshold - EPS))
    return met.select("src", "dst").distinct()


def similar_classes(weights: DataFrame, threshold: float = 0.6) -> tuple[DataFrame, DataFrame]:
    """Classes of identical vectors (doc, rep), and pairs (src, dst, cosine) of their first members above ``threshold``."""
    # Collapse identical vectors into classes represented by their smallest id.
    sig = weights.groupBy("doc").agg(F.sha2(F.to_json(F.array_sort(F.collect_list(
        F.struct("term", F.round("w", 12).alias("w"))))), 256).alias("__sig"))
    classes = sig.withColumn("rep", F.min("doc").over(Window.partitionBy("__sig"))).select("doc", "rep").persist()
    reps = stored(weights.join(classes.filter(F.col("doc") == F.col("rep")).select("doc"), "doc", "left_semi"), "title-weights")

    # Terms are numbered from rare to common; those up to RARE_TERM documents come first.
    held_by = stored(reps.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term-lists")
    numbers = rank_in_order(held_by, [F.col("n"), F.col("term")], "number").select("term", F.col("number").cast("int").alias("number"))
    numbered = join_small(reps, numbers, "term").select("doc", F.col("number").alias("term"), "w")
    vectors = stored(with_vectors(reps.select("doc").distinct(), numbered), "title-vectors")
    cands = candidate_pairs(shared_term_keys(vectors, held_by.filter(F.col("n") <= RARE_TERM).count(), threshold), threshold)
    ea = reps.select(F.col("doc").alias("src"), "term", F.col("w").alias("wa"))
    eb = reps.select(F.col("doc").alias("dst"), "term", F.col("w").alias("wb"))
    dots = cands.join(ea, "src").join(eb, ["dst", "term"]).groupBy("src", "dst").agg(
        F.sum(F.col("wa") * F.col("wb")).alias("cosine"))
    return classes, dots.filter(F.col("cosine") > F.lit(threshold))


def similarity_links(weights: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Edges (src, dst) that connect the same documents as all similar pairs do, without pairs of identical vectors."""
    classes, rep_pairs = similar_classes(weights, threshold)
    links = rep_pairs.select("src", "dst")
    if threshold >= 1.0:
        return links
    return links.unionByName(classes.filter("doc <> rep").select(F.col("rep").alias("src"), F.col("doc").alias("dst")))


def similar_pairs(weights: DataFrame, threshold: float = 0.6) -> DataFrame:
    """All document pairs src < dst with cosine strictly above ``threshold`` (exact)."""
    classes, rep_pairs = similar_classes(weights, threshold)
    # Expand classes: members of two similar classes pair up, members of one class pair with cosine 1.
    members = classes.select("rep", "doc")
    across = (rep_pairs.join(members.select(F.col("rep").alias("src"), F.col("doc").alias("d1")), "src")
              .join(members.select(F.col("rep").alias("dst"), F.col("doc").alias("d2")), "dst")
              .select(F.least("d1", "d2").alias("src"), F.greatest("d1", "d2").alias("dst"), "cosine"))
    same = (members.alias("m1").join(members.alias("m2"), "rep")
            .filter(F.col("m1.doc") < F.col("m2.doc"))
            .select(F.col("m1.doc").alias("src"), F.col("m2.doc").alias("dst"), F.lit(1.0).alias("cosine")))
    if threshold >= 1.0:
        same = same.filter(F.lit(False))
    return across.unionByName(same)


def component_labels(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) of every node of an undirected edge list (src, dst); the smallest node names the component.

    A node starts with the smallest id among itself and its neighbours.  Each
    round takes the smallest label around a node, then that label's own label.
    Labels only decrease and stay inside the component, so they end at its
    smallest id.  Every round's labels are written out; small ones are then
    broadcast by the planner, large ones shuffled.
    """
    a, b = F.col("src"), F.col("dst")
    ends = F.explode(F.array(F.struct(a.alias("node"), b.alias("other")), F.struct(b.alias("node"), a.alias("other")),
                             F.struct(a.alias("node"), a.alias("other")), F.struct(b.alias("node"), b.alias("other"))))
    around = stored(edges.select(ends.alias("e")).select("e.*").distinct(), "edges")
    labels = stored(around.groupBy("node").agg(F.min("other").alias("label")), "labels")
    for _ in range(max_rounds):
        known = labels.select(F.col("node").alias("other"), F.col("label").alias("next"))
        nearest = around.join(known, "other").groupBy("node").agg(
            F.min("next").alias("low"), F.max(F.when(F.col("node") == F.col("other"), F.col("next"))).alias("old"))
        step = nearest.join(known, F.col("low") == F.col("other")).select("node", F.col("next").alias("label"), "old")
        labels = stored(step, "labels")
        if labels.filter("label <> old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError("components did not converge")


def components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Connected components of an undirected edge list: (doc_id, component, size)."""
    labels = component_labels(edges, max_rounds)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "size")


def component_sizes(comps: DataFrame, min_size: int = 10) -> DataFrame:
    """Number of components of each size, flagging sizes >= min_size."""
    per = comps.select("component", "size").distinct()
    return per.groupBy("size").agg(F.count(F.lit(1)).alias("components")).select(
        "size", "components", (F.col("size") >= F.lit(min_size)).alias("large"))
