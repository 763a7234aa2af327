"""Tests for timestamp, numeric, text and HTML column expressions."""

from datetime import datetime
from html.parser import HTMLParser

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabcart.functions import markup, numbers, text, wallclock

NAN = float("nan")
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def evaluate(frame, data_type, inputs, expression):
    df = frame(f"x {data_type}", [(value,) for value in inputs])
    return [value for (value,) in df.select(expression).collect()]


def assert_maps(frame, cases, expression):
    assert (
        dict(zip(cases, evaluate(frame, "string", cases, expression), strict=True))
        == cases
    )


def hrefs():
    return F.transform(markup.anchor_hrefs("x"), markup.attribute_text)


def test_parses_only_valid_iso_timestamps(frame):
    cases = {
        "2025-01-31 08:05:00": datetime(2025, 1, 31, 8, 5),
        "  2025-03-09T02:30:00Z ": DST_GAP_TIMESTAMP,
        "2025-01-31T08:05:00.1234569999Z": datetime(2025, 1, 31, 8, 5, 0, 123456),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }
    # Synthetic invalid inputs.
    unparseable = [
        None,
        "",
        "2025",
        "2025-01-31",
        "2025-1-31 08:05:00",
        "2025-02-30 08:05:00",
        "2025-01-31 24:00:00",
        "2025-01-31 08:05:60",
        "0000-01-01 00:00:00",
        "2025-01-31 08:05:00+01:00",
        "2025-01-31 08:05:00\n",
        "01/31/2025 08:05",
    ]
    assert_maps(
        frame, cases | dict.fromkeys(unparseable), wallclock.parse_timestamp(F.col("x"))
    )


def test_parses_additional_formats_as_wall_clock_time(frame):
    cases = {
        "03/09/2025 02:30": DST_GAP_TIMESTAMP,
        "2025-03-09 02:30:00": DST_GAP_TIMESTAMP,
        "13/09/2025 02:30": None,
        "": None,
        None: None,
    }
    assert_maps(
        frame, cases, wallclock.parse_timestamp(F.col("x"), ["MM/dd/yyyy HH:mm"])
    )


def test_weekday_functions_handle_sunday(frame):
    weekday_fields = F.struct(
        wallclock.weekday_run_id("x"),
        wallclock.day_of_week("x"),
        wallclock.day_name("x"),
    )
    end_of_sunday = datetime(2025, 1, 5, 23, 59, 59, 999999)
    assert evaluate(frame, "timestamp_ntz", [end_of_sunday], weekday_fields) == [
        (7, 0, "Sunday")
    ]


def test_wall_clock_functions_ignore_dst_transition(frame):
    midnight = wallclock.timestamp_literal(datetime(2025, 3, 9))
    time_fields = F.struct(
        wallclock.hour_start("x"),
        wallclock.seconds_between(midnight, F.col("x")),
        wallclock.epoch_minute(F.col("x")) - wallclock.epoch_minute(midnight),
        wallclock.month_label("x"),
    )
    expected = (datetime(2025, 3, 9, 2), 9000, 150, "2025-03")
    assert evaluate(frame, "timestamp_ntz", [DST_GAP_TIMESTAMP], time_fields) == [
        expected
    ]


def test_converts_nan_and_out_of_range_values_to_null(frame):
    values = [NAN, None, -1.0, 0.0, float("inf")]
    assert evaluate(frame, "double", values, numbers.nan_to_null("x")) == [
        None,
        *values[1:],
    ]
    assert (
        evaluate(frame, "double", values, numbers.non_negative_or_null("x"))
        == [None] * 3 + values[3:]
    )
    finite = evaluate(frame, "double", values, numbers.finite_or_null(F.col("x")))
    assert finite == [None, None, -1, 0, None]


def test_dedup_key_lowercases_only_ascii_letters(frame):
    cases = {" ÉLAN Box ": "Élan box", "  ": None, None: None, "\tA": "\ta"}
    assert_maps(frame, cases, text.dedup_key("x"))


def test_extracts_month_and_taxi_type_from_file_name(frame):
    cases = {
        "a/yellow_2025-01_2024-12.parquet": ("2025-01", "yellow"),
        "YELLOW_backlog.parquet": ("undated", "green"),
    }
    assert_maps(frame, cases, F.struct(text.file_month("x"), text.taxi_type("x")))


def test_href_extraction_follows_browser_parsing_rules(frame):
    cases = {
        '<A HREF="a"><a href=\'b\'><a href=c><a\n href = "d ">': ["a", "b", "c", "d "],
        '<a title="1 > 0" href="a"><a title=\'href="no"\' href="b">': ["a", "b"],
        '<a data-href="no"><area href="no"><abbr href="no"><a hreflang="no" href="a">': [
            "a"
        ],
        '<a href="first" href="second"><a href><a name="x"href="a"/>': ["first", "a"],
        '<!-- <a href="no"> --><a href="a"><!-- <a href="no">': ["a"],
        '<script>"<a href=\'no\'><!--"</SCRIPT ><a href="a">--><style><a href=no></style>': [
            "a"
        ],
        '<!-- <script> --><a href="a"></script>': ["a"],
        '<img alt="<a href=\'no\'> <!--"><a href="a">': ["a"],
        '1 < 2 <a href="a">it\'s</a><a href="cut': ["a"],
        "": [],
        None: None,
    }
    assert_maps(frame, cases, hrefs())


def test_entities_are_decoded_once(frame):
    cases = {
        "a&amp;b&amp;amp;": "a&b&amp;",
        "&#121;ellow&#x2D;&period;parquet": "yellow-.parquet",
        "&eacute;&#128512;&amp;lt;": "é😀&lt;",
        "?a=1&copy=2&nosuch;&": "?a=1&copy=2&nosuch;&",
        "&#0;&#99999999999999999999;": "\N{REPLACEMENT CHARACTER}" * 2,
    }
    assert_maps(frame, cases, markup.attribute_text(F.col("x")))


def test_huge_tags_and_comments_do_not_overflow_the_stack(frame):
    page = (
        "<a " + "x=1 " * 100_000 + 'href="a"><!--' + "-" * 500_000 + '--><a href="b">'
    )
    assert evaluate(frame, "string", [page], hrefs()) == [["a", "b"]]


class AnchorCollector(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.hrefs = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs += [value for name, value in attrs if name == "href"][:1]


ATTRIBUTES = st.tuples(
    st.sampled_from([" ", "\n  "]),
    st.sampled_from(["href", "HREF", "data-href", "title"]),
    st.sampled_from(["=", " = "]),
    st.sampled_from(
        ['"a b"', "'x\"y'", "p/q.parquet", '"<a href=z>"', '"&amp;&#65;&lt;"', '"-->"']
    ),
).map("".join)
TAGS = st.builds(
    lambda name, attributes: f"<{name}{''.join(attributes)}>",
    st.sampled_from(["a", "A", "area", "p"]),
    st.lists(ATTRIBUTES, max_size=3),
)
HTML_FRAGMENTS = TAGS | st.sampled_from(
    ["</a>", "it's", "<!-- <a href=no> -->", "<script>'<a href=no>'</script>"]
)


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(HTML_FRAGMENTS, max_size=8).map("".join), min_size=20, max_size=20
    )
)
def test_href_extraction_matches_stdlib_html_parser(frame, pages):
    expected = [AnchorCollector(page).hrefs for page in pages]
    assert evaluate(frame, "string", pages, hrefs()) == expected
