"""Vector links against all pairs, and main texts of small made-up pages."""

from __future__ import annotations

import time
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from seismolake.llm import cover_tree
from seismolake.llm.main_text import extract, main_texts


def test_vector_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    near = np.repeat(base[:6], 25, axis=0) + rng.normal(size=(150, 16)) * 0.16
    points = np.concatenate([base, near, near[:5], near[5:8] * 3]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 2.0]]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    monkeypatch.setattr(cover_tree, "BLOCK", 50)
    got = cover_tree.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string")).collect()

    unit = points.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(points))
    for _ in range(len(points)):
        label = np.minimum(label, np.where(linked, label[None, :], len(points)).min(axis=1))
    expected = {i: (int(linked[i].sum()), int(label[i])) for i in range(len(points))} | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert linked.sum() > 500
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert cover_tree.near_duplicates(none).count() == 0


def test_vectors_meet_only_blocks_near_them():
    def meetings(blocks: int) -> float:
        rng = np.random.default_rng(9)
        # An arc on the sphere: every vector has neighbours on two sides only.
        angle = rng.uniform(0, np.pi, 40 * blocks)
        points = np.c_[np.cos(angle), np.sin(angle)]
        chosen = cover_tree.pivots(points, blocks)
        near = points @ chosen.T
        own = near.argmax(axis=1).astype(np.int32)
        radius = np.array([np.sqrt(2 - 2 * min(near[own == p, p].min(initial=1), 1)) for p in range(blocks)])
        shared = SimpleNamespace(value=(chosen, radius, np.arange(blocks), np.ones(blocks, np.int64)))
        batch = pa.RecordBatch.from_pydict({"vector": pa.array(points.tolist()), "pivot": pa.array(own), "block": pa.array(own)})
        return sum(out.num_rows for out in cover_tree._meeting_rows(shared, 0.9999)([batch])) / len(points)

    assert meetings(50) < 3 and meetings(100) < 4


LONG = "This paragraph has many words so that its ratio of text to tags is high, as in any article."
PAGE = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><a href="/">Site</a></header>
<div id="cookie-notice">We use cookies</div><div class="wrap"><div class="post"><h2>Title</h2><p>{LONG}<p>Short &amp; <b>sweet</b>.
<ul><li>one</li><li>two</li></ul><form><label>Mail</label></form><p>{LONG}</p></div><div class="sidebar"><p>Read also</p></div></div>
<section id="comments"><p>First! {LONG} {LONG}</p></section><footer>(c)</footer></body></html>"""


def test_main_text_of_pages(spark):
    text = "\n\n".join(["Title", LONG, "Short & sweet.", "one", "two", LONG])
    assert extract(PAGE) == text
    assert extract("<nav><a>x</a></nav><article><h1>Only</h1></article>") == "Only"
    rows = [(1, "u", PAGE, "x"), (2, None, None, None), (3, "v", "", "x"), (3, "v", "", "x")]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, text), (2, ""), (3, ""), (3, "")]


def test_main_text_keeps_all_parts_of_an_article():
    long = [f"{k} {LONG}" for k in range(10)]
    parts = ["".join(f"<p>{x}</p>" for x in some) for some in (long[:8], long[8:])]
    menu = "<div><ul><li><a href='/'>Home</a></li></ul></div>"
    page = f"<body>{menu * 5}<div><section>{parts[0]}</section><section>{parts[1]}</section></div></body>"
    assert extract(page) == "\n\n".join(long)
    items = "".join(f"<li>{x}</li>" for x in long[:9])
    page = f"<body>{menu * 5}<div><h1>Title</h1><p>Before.</p><ol>{items}</ol><p>{long[9]}</p><p>After.</p></div></body>"
    assert extract(page) == "\n\n".join(["Title", "Before.", *long, "After."])


def test_labels_on_the_text_itself_do_not_remove_it():
    long = [f"{k} {LONG}" for k in range(6)]
    text = "".join(f"<p>{x}</p>" for x in long)
    side = f"<div class='sidebar'><p>{LONG}</p></div>"
    for start in ("<div class='content-sidebar-wrap'>", "<div class='with-comments'>", "<form id='page'>", "<div class='has-sidebar'><form>"):
        assert extract(f"<body>{start}<div>{text}</div>{side}</body>") == "\n\n".join(long)
    assert extract(f"<main><div class='elementor-widget-theme-post-content'>{text}</div></main>") == "\n\n".join(long)
    widgets = "".join(f"<div class='widget'><p>{x}</p></div>" for x in long)
    assert extract(f"<body><div>{widgets}</div>{side}</body>") == "\n\n".join(long)
    comments = f"<div id='comments'>{text * 4}</div>"
    assert extract(f"<body><div class='with-comments'><div>{text}</div>{comments}</div></body>") == "\n\n".join(long)


def test_deep_and_broken_pages_take_linear_time():
    deep = 40_000
    begun = time.monotonic()
    assert extract("<div class='x'>" * deep + LONG + "</div>" * deep) == LONG
    assert extract("<div class='ad'>" * deep + LONG) == LONG
    assert extract("<div class='x'>" * deep + f"<p>{LONG}</p>" * 3) == "\n\n".join([LONG] * 3)
    assert extract("<li><div>" + "<x>" * deep + LONG + "</li>" * deep) == LONG
    assert extract(f"<p>{LONG}</p>" + "<a " * deep) == LONG
    assert time.monotonic() - begun < 20
