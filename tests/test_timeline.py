import pytest

from tests.builders import at, make_df, post, rows_of
from threadtally.operators import timeline
from threadtally.operators.timeline import Cursor
from threadtally.schemas import POST

TIED_TIMESTAMP = "2024-02-29 12:00"


@pytest.fixture
def posts(spark):
    rows = [post(post_id, 1, TIED_TIMESTAMP) for post_id in range(10, 17)]
    rows += [
        post(1, 1, "2024-03-01"),
        post(99, 1, "2024-01-01 00:00:00.25"),
        post(0, 1, None),
    ]
    return make_df(spark, rows, POST.schema)


def test_pagination_returns_each_timestamped_post_once_in_order(posts):
    pages, cursor = [], None
    while page := rows_of(
        timeline.timeline_page(posts, cursor, page_size=3), "posted", "post_id"
    ):
        pages.append([post_id for _, post_id in page])
        cursor = Cursor(*page[-1])
    assert pages == [[1, 16, 15], [14, 13, 12], [11, 10, 99]]


def test_cursor_without_id_skips_all_posts_with_same_timestamp(posts):
    assert rows_of(
        timeline.get_posts_before(posts, Cursor(at(TIED_TIMESTAMP))), "post_id"
    ) == [(99,)]


@pytest.mark.usefixtures("as_if_large")
def test_ties_are_counted_across_multiple_page_boundaries(posts):
    cursors_df = timeline.compute_page_cursors(posts, page_size=3)
    assert sorted(rows_of(cursors_df, "page_no", "before_id", "n_tied_after")) == [
        (1, 15, 5),
        (2, 12, 2),
        (3, 99, 0),
    ]


def test_resume_cursor_points_to_oldest_timestamped_post(posts):
    assert timeline.get_resume_cursor(posts) == Cursor(at("2024-01-01 00:00:00.25"), 99)
    assert timeline.get_resume_cursor(posts.where("post_id <> 99")) == Cursor(
        at(TIED_TIMESTAMP), 10
    )
    assert timeline.get_resume_cursor(posts.where("post_id = 0")) is None
