"""Vectors of several lengths in crowded filters, and pages with tags that are easy to misread."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import embeddings, html


def test_links_of_mixed_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(13)
    rows = []
    for size in (4, 6):
        centres = np.vstack([np.eye(size), -np.eye(size)])[:5] * 10
        for k in range(150):
            rows.append((len(rows), (centres[k % 5] + rng.standard_normal(size) * 0.05).tolist(), "x" if k % 10 else None, 1, 2))
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label string, copies int, found int")
    # Cells of 20 vectors cut every filter into blocks.
    got = {r.vec_id: r for r in embeddings.near_duplicates(df, limit=20).collect()}
    for k, v, label, *_ in rows:
        linked = [j for j, w, other, *_ in rows if label and other and len(w) == len(v) and np.dot(v, w) >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w)]
        assert got[k].n_links == max(0, len(linked) - 1)
        assert got[k].component_id == min(linked, default=k)


def test_articles_survive_custom_and_closed_tags():
    # Made-up page parts.
    prose = "Seven green lamps burn under the quiet window tonight and nobody minds the rain"
    for part in ("<svg viewBox='0 0 9 9'/>", "<button-group>", "<select-box></select-box>", "<svg><path/></svg>", "<iframe src='x' />", "<script>var a = '<p>no</p>'</script>"):
        assert html.PageModel().text(f"<article><p>First</p>{part}<p>{prose}</p></article>") == f"First\n\n{prose}"
    chapter = f"<section id='related'><h2>Related work</h2><p>{prose}</p></section>"
    assert html.PageModel().text(f"<article><p>{prose}</p>{chapter}</article>") == f"{prose}\n\nRelated work\n\n{prose}"
    links = "<div class='related'>" + "<a href='/x'>Read this too</a> " * 9 + "</div>"
    assert html.PageModel().text(f"<article><p>{prose}</p>{links}</article>") == prose
