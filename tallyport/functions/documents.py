"""Validate that a string contains exactly one complete JSON or XML document.

Spark's JSON and XML readers stop at the end of the first document and ignore trailing content,
so a file that was written twice, or over a longer file, would silently be read only in part.
"""

# True if the variant ``envelope``, parsed from ``wrap_with_sentinel`` output, wraps exactly one
# JSON value.
IS_COMPLETE_JSON = "(try_variant_get(envelope, '$.sealed', 'BOOLEAN') IS TRUE)"

_XML_MISC_PATTERN = r"(?:\s|<!--.*?-->|<\?.*?\?>)*+"


def wrap_with_sentinel(json_text: str) -> str:
    """Wrap the JSON as an object's ``document`` field, followed by a ``sealed`` sentinel field."""
    return f"""concat('{{"document":', {json_text}, ',"sealed":true}}')"""


def ends_with_root(xml_text: str) -> str:
    """Check that only whitespace, comments and processing instructions follow the root element."""
    root_element = r"<([^\s/>]++)(?>.*?</\1\s*>)"
    return rf"({xml_text} NOT RLIKE r'(?s)\A[^<]*+{_XML_MISC_PATTERN}{root_element}{_XML_MISC_PATTERN}.')"
