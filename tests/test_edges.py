"""Edge-list parsing, rejected pieces and edge endpoints."""

from __future__ import annotations

from made_frames import edges_df, lines_df

from hoptally.operators import edges as E

KEPT = {
    "a\tb": ("a", "b"),
    "a   b": ("a", "b"),
    "a b  ": ("a", "b"),
    "a\x0bb": ("a", "b"),
    "a b\r": ("a", "b"),
    " a": ("", "a"),
    "# comment": ("#", "comment"),
    "007 7": ("007", "7"),
    "@zoë_77 x": ("@zoë_77", "x"),
}
DROPPED_TOO_MANY = [" a b", "a b c"]
DROPPED_TOO_FEW = ["a", "a ", "a,b", "a\xa0b", "   "]


def test_single_piece_edges_follow_whitespace_rules(spark):
    values = list(KEPT) + DROPPED_TOO_MANY + DROPPED_TOO_FEW
    got = {
        values[r.line_id]: (r.user_id, r.follower_id)
        for r in E.parse_edges(lines_df(spark, values)).collect()
    }
    assert got == KEPT


def test_multi_line_values_number_non_empty_pieces(spark):
    df = lines_df(spark, ["a b\r\n\r\nc d\n\ne f g\n"])
    got = sorted((r.piece_no, r.user_id, r.follower_id) for r in E.parse_edges(df).collect())
    assert got == [(1, "a", "b"), (3, "c", "d")]


def test_rejected_pieces_carry_reasons(spark):
    df = lines_df(spark, [None, "", "\n\n", "a b\nx\n  \np q r", "ok fine"])
    got = sorted((r.line_id, r.piece_no, r.piece, r.reason) for r in E.rejected_pieces(df).collect())
    assert got == [
        (0, 0, None, "null"),
        (1, 0, "", "empty"),
        (2, 0, "\n\n", "empty"),
        (3, 2, "x", "too_few_fields"),
        (3, 3, "  ", "too_few_fields"),
        (3, 4, "p q r", "too_many_fields"),
    ]


def test_edge_endpoints_double_every_usable_row(spark):
    df = edges_df(spark, [("a", "b"), ("a", "b"), ("c", "c"), (None, "x"), ("y", None)])
    got = sorted(
        E.edge_endpoints(df).collect(), key=lambda r: (r.node, r.user_id, r.follower_id or "")
    )
    assert [tuple(r) for r in got] == [
        ("a", "a", "b"),
        ("a", "a", "b"),
        ("b", "a", None),
        ("b", "a", None),
        ("c", "c", None),
        ("c", "c", "c"),
    ]
