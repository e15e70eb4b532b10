"""One round of polling takes everything a queue holds."""

from msgtally.sources.queue import PollPartition, QueueStreamReader


class Holding:
    """A queue made up for the test: 250 messages, with an empty answer after every fifth request."""

    def __init__(self):
        self.left, self.requests = 250, 0

    def receive(self, most):
        self.requests += 1
        if self.requests % 5 == 0:
            return []
        taken = min(most, self.left)
        self.left -= taken
        return [{"message_id": str(self.left + i), "body": "b"} for i in range(taken)]


def holding(**options):
    return Holding()


def test_a_round_drains_the_queue():
    reader = QueueStreamReader({"clientFactory": "test_poll_rounds:holding"})
    assert len({row[0] for row in reader.read(PollPartition(0, 1))}) == 250


def test_a_bound_still_holds():
    reader = QueueStreamReader({"clientFactory": "test_poll_rounds:holding", "maxMessagesPerPoller": "25"})
    assert len(list(reader.read(PollPartition(0, 1)))) == 25


class Busy:
    """A queue made up for the test that never runs dry."""

    def receive(self, most):
        return [{"message_id": "m", "body": "b"}]


def busy(**options):
    return Busy()


def test_a_round_leaves_time_to_delete():
    import time

    reader = QueueStreamReader({"clientFactory": "test_poll_rounds:busy", "visibilityTimeoutSeconds": "5"})
    began = time.monotonic()
    assert list(reader.read(PollPartition(0, 1)))
    assert 0.4 < time.monotonic() - began < 2
