"""Main text extraction on made-up pages whose main text is known."""

import random

import numpy as np

from jobscope.llm.main_text import BoostedTrees, blocks_of, chosen, extract_main_text, learn_pages, measured, parse


def sentence(rng, n):
    return " ".join(rng.choice("sun moon river stone light wind".split()) for _ in range(n)).capitalize() + "."


def made_up_page(rng, plain):
    """A page with menus, a sidebar, a notice and comments around an article; ``plain`` pages use only div."""
    text = [sentence(rng, rng.randrange(3, 60)) for _ in range(rng.randrange(1, 8))]
    body = "".join(f"<p>{t[:5]}<b>{t[5:9]}</b>{t[9:]}\n" for t in text)
    links = "".join(f'<li><a href="/{i}">{sentence(rng, 1)}</a>' for i in range(6))
    if plain:
        page = (f'<div id="menu"><ul>{links}</ul></div><div class="cookie-notice"><p>We use cookies.</p></div>'
                f'<div class="post-content">{body}</div><div class="sidebar">{sentence(rng, 20)}</div>'
                f'<div class="comments"><p>{sentence(rng, 15)}</p></div><form><p>Search</p></form>')
    else:
        page = (f"<nav><ul>{links}</ul></nav><div class='ad'>{sentence(rng, 9)}</div><article>{body}</article>"
                f"<aside>{sentence(rng, 20)}</aside><footer>&copy; {sentence(rng, 4)}</footer>")
    return f"<html><head><title>x</title><script>var a='<p>no</p>';</script></head><body>{page}</body></html>", "\n\n".join(text)


def test_held_out_pages(spark):
    rng = random.Random(1)
    train = [made_up_page(rng, False) for _ in range(150)]
    test = [made_up_page(rng, i % 2 == 0) for i in range(100)]
    schema = "page_id long, url string, html string"
    model = learn_pages(spark.createDataFrame([(i, "u", p) for i, (p, _) in enumerate(train)], schema))
    bare = sentence(rng, 40)
    odd = [(200, None, None), (201, "u", ""), (202, "u", "only text"), (203, "u", "<div>" * 5000 + "deep"),
           (203, "u", "<"), (204, "u", "<article><p>A &amp; B&nbsp;<br>c</article>"),
           (205, "u", f"<html><body><nav><a href='/'>Home</a></nav><b>{bare[:9]}</b>{bare[9:]}<br><br>{bare}</body></html>")]
    rows = extract_main_text(spark.createDataFrame([(i, "u", p) for i, (p, _) in enumerate(test)] + odd, schema), model).collect()
    assert len(rows) == 107 and all(r.n_chars == len(r.text) for r in rows)
    found = {r.page_id: r.text for r in rows}
    assert sum(found[i] == text for i, (_, text) in enumerate(test)) >= 95
    assert found[200] == found[201] == "" and found[204] == "A & B c"
    assert found[202] == "only text" and found[205] == f"{bare} {bare}"


def test_scripts_end_at_their_closing_tag_only():
    for script in ("for(i=0;i<n;i++){f()}", "a='<!--'", "if(a<b)c='\"'", "d='</p>'"):
        for tag in ("script", "style", "textarea", "title"):
            nodes = parse(f"<div><{tag}>{script}</{tag.upper()} ><p>one</p></div><p>two</p>")
            assert [n.tag for n in nodes] == ["html", "div", tag, "p", "p"]
            assert blocks_of(nodes, np.ones(len(nodes), bool)) == "one\n\ntwo"


def test_quotes_inside_tags():
    for tag in ("a title=don't", 'a "', "a b='>' c", 'a b = "x>y"', 'a b="', "a b==", "a b=c'd='e"):
        nodes = parse(f"<{tag}>one two</a> three isn't four <b>five</b>")
        assert blocks_of(nodes, np.ones(len(nodes), bool)) == "one two three isn't four five"


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(float)
    model = BoostedTrees(x[:1000], y[:1000])
    assert ((model.scores(x[1000:]) > 0) == y[1000:]).mean() > 0.95


def test_rejected_parents_keep_children_out():
    nodes = parse("<div><p>one</p><p>two</p></div><div><p>three</p></div>")
    measured(nodes)
    scores = np.array([0, 3, 1, -1, -9, 5], float)  # root, div, p, p, div, p
    scores[4], nodes[4].inside = -9, 0
    assert blocks_of(nodes, chosen(nodes, scores)) == "one\n\ntwo"


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(none, learn_pages(none)).count() == 0
