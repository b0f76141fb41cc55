"""Hand-written sentences, independent of the tagger's training templates. ``<kind|value>`` annotates a PII span.

All names, addresses, numbers and credentials are synthetic test data.
"""

from __future__ import annotations

import re

ANNOTATED_LINES = """
Contact <name|John Smith> at <address|12 Baker Street>, London.
He lives on Sunset Dr. The house is red.
api_key="<secret|5d41402abc4b2a76b9719d911017c592ae3f07b1>"
password=<secret|hunter2secret99>
Please wire the deposit to <iban|DE89 3704 0044 0532 0130 00> before Friday.
The refund went to account <iban|GB82 WEST 1234 5698 7654 32>, not to ours.
Her bank lists it as <iban|FR7630006000011234567890189>.
Yesterday <name|Sarah Okafor> and <name|Daniel Weiss> reviewed the lease.
Our thanks go to Prof. <name|Ingrid Halvorsen> for the samples.
The parcel was left with Mrs <name|Tanaka> next door.
Dear <name|Priya Raman>, your order has shipped.
The witness, <name|Kwame Boateng>, declined to comment.
Minutes were taken by <name|Laura M. Fenwick>.
Deliveries go to <address|480 Juniper Avenue> after noon.
They moved from <address|7 Mill Lane> to <address|1530 Old Harbor Road> last spring.
Die Praxis liegt in der <address|Lindenstraße 14> in Bonn.
You can reach the night desk on <phone|(415) 555-0142> until six.
Mobile: <phone|202-555-0177>
Ring <phone|020 7946 0958> if the gate is locked.
The form showed <ssn|078-05-1120> in the second box.
Write to <email|helen [at] postbox [dot] example> for a copy.
export STORAGE_SECRET_KEY=<secret|q8Zr41LmX0pTb7Vn3sKe9WcY2hUd6GaJ>
{"user":"deploy","token":"<secret|b7e23ec29af22b0b4e41da31e868d572>"}
curl -H "Authorization: Bearer <secret|xk29Fh3Lq0Zp8Rt5Vb1Nm7Cw4Ys6>" localhost
GET /feed?token=<secret|91ac3f0e77b2d4c85e6a1f09b3d7c2e4>&page=2
db_password: '<secret|Tr0ub4dor3x>'
The Golden Gate Bridge opened in 1937 after four years of work.
Wall Street closed higher on Tuesday, led by General Motors.
Fixed in commit 3f786850e387550fdab836ed7e6dc881de23001b last week.
Set timeout=30 and retries=5 in the client, or mode="fast" for tests.
The key to good bread is time, and the secret is a hot oven.
Sales in 2021 2022 2023 rose by 4.5% a year.
The train leaves at 10:45 from platform 12 in Union Station.
Contact Support if the problem persists.
ISBN 978-3-16-148410-0 is out of print.
Chapter 12 Advanced Topics covers the rest.
""".strip().splitlines()

_ANNOTATION_PATTERN = re.compile(r"<(\w+)\|(.*?)>")
TEXTS = [_ANNOTATION_PATTERN.sub(r"\2", line) for line in ANNOTATED_LINES]
SPANS = {
    (
        row,
        match[1],
        start := len(_ANNOTATION_PATTERN.sub(r"\2", line[: match.start()])),
        start + len(match[2]),
    )
    for row, line in enumerate(ANNOTATED_LINES)
    for match in _ANNOTATION_PATTERN.finditer(line)
}
