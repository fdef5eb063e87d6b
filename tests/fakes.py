"""Made-up endpoints for tests; importable by Python workers as ``tests.fakes``."""

import json
import os


class Recorder:
    """A transport that keeps nothing and accepts everything; the batch log is the record."""

    def __call__(self, body):
        return 200, '{"errors": false, "items": []}'


class Busy:
    """A transport that refuses the first requests."""

    def __init__(self, refusals):
        self.refusals = refusals

    def __call__(self, body):
        self.refusals -= 1
        return (503, "busy") if self.refusals >= 0 else (200, '{"errors": false, "items": []}')


class Picky:
    """A transport that refuses every other document of five and takes the two when they come back alone."""

    def __call__(self, body):
        statuses = {5: [201, 429, 201, 429, 201], 2: [201, 201]}[body.count(b"\n") // 2]
        return 200, json.dumps({"errors": 429 in statuses, "items": [{"index": {"status": s}} for s in statuses]})


class FakeService:
    """A made-up in-process price service: 0.5 x price, fails when floor(price) % 7 == 0, and
    resets the connection on the first call of prices ending in .25. Every call is logged to a
    file so the test can count them."""

    def __init__(self, log_dir):
        self.log_dir = log_dir

    def __call__(self, url):
        price = float(url.rsplit("=", 1)[1])
        log = os.path.join(self.log_dir, url.rsplit("=", 1)[1])
        first = not os.path.exists(log)
        with open(log, "a") as f:
            f.write("x\n")
        if url.endswith(".25") and first:
            return None, None, "connection reset by peer"
        if int(price) % 7 == 0:
            return 503, "<html>busy</html>", None
        return 200, '{"price": %s}' % (price * 0.5), None
