"""Compare the feed readers with Python's standard library parsers on malformed documents."""

import json
from xml.etree import ElementTree

from tallyport.sources.deliveries import get_feed_deliveries
from tallyport.sources.tariff_xml import parse_tariffs
from tallyport.sources.workspace import read_input
from tests.builders import (
    answer,
    make_trade_batch,
    make_macro_record,
    make_trade_record,
    make_saved_file,
    values,
)

XML = """<?xml version='1.0'?>
<!-- <Obs OBS_VALUE="not this"/> -->
<m:Data xmlns:m="urn:m" xmlns:a.b="urn:a" xmlns="urn:default">
  <m:Header><m:Name xml:lang="en"><![CDATA[<Series>]]></m:Name><Sender id="x"/></m:Header>
  <m:DataSet a.b:kind="rates">
    <a.b:Series TIME_PERIOD='2020' NOMENCODE="inherited">
      <a.b:Obs OBS_VALUE="1"/>
      <Obs OBS_VALUE = '2' NOMENCODE=" a>b &amp; &#233; 'c' "></Obs>
      <Note>text</Note>
      <Obs OBS_VALUE="3" NOMENCODE=""><Note><Note/></Note></Obs>
    </a.b:Series>
    <Series/>
    <Series TIME_PERIOD="2021" OBS_VALUE="4">stray text<Obs/><?note x?></Series>
  </m:DataSet>
  <m:DataSet/>
  <m:DataSet><Series><Obs TIME_PERIOD="2022" OBS_VALUE="5" NOMENCODE="null"/></Series></m:DataSet>
</m:Data>
<!-- end -->
"""


def make_malformed_variants(document: str) -> list[str]:
    """Return the document truncated at every position, plus variants with trailing content."""
    truncated = [document[:end] for end in range(len(document) + 1)]
    return truncated + [
        document + suffix for suffix in (" \n", "x", "]", "}", "<x/>", document)
    ]


def parse_json_or_none(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return None


def test_tariff_parser_matches_elementtree(spark, given):
    bodies = [
        *make_malformed_variants(XML),
        XML.replace("&amp;", "&"),
        XML.replace("</Note></Obs>", "</Obs>"),
    ]
    expected = []
    for delivery_id, body in enumerate(bodies, start=1):
        try:
            root = ElementTree.fromstring(body)
        except ElementTree.ParseError:
            continue
        for series in root.iterfind("{*}DataSet/{*}Series"):
            for observation in series.iterfind("{*}Obs"):
                attrs = series.attrib | observation.attrib
                expected.append(
                    (delivery_id, int(attrs["OBS_VALUE"]), attrs.get("NOMENCODE", ""))
                )
    data = given(feed_responses=[answer("tariff", "request", body) for body in bodies])
    parsed_df = parse_tariffs(
        get_feed_deliveries(read_input(spark, data, "feed_responses"), "tariff")
    )
    assert (
        values(parsed_df.filter("is_staged"), "delivery_id", "rate_pct", "nomenclature")
        == expected
    )
