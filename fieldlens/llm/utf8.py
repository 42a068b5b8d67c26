"""Incremental UTF-8 decoding for chunked input, such as byte-level tokens that end mid-character."""

from __future__ import annotations

_CONTINUATION_RANGE = (0x80, 0xBF)

# Well-formed sequences per the Unicode standard: a lead byte range, and the range of each continuation byte.
_VALID_SEQUENCES = (
    ((0xC2, 0xDF), (_CONTINUATION_RANGE,)),
    ((0xE0, 0xE0), ((0xA0, 0xBF), _CONTINUATION_RANGE)),
    ((0xE1, 0xEC), (_CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xED, 0xED), ((0x80, 0x9F), _CONTINUATION_RANGE)),
    ((0xEE, 0xEF), (_CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xF0, 0xF0), ((0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xF1, 0xF3), (_CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE)),
    ((0xF4, 0xF4), ((0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead_byte: ranges
    for (low, high), ranges in _VALID_SEQUENCES
    for lead_byte in range(low, high + 1)
}


class Utf8StreamDecoder:
    """A streaming decoder that emits each character as soon as it is complete. Malformed bytes become U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Return the characters completed by ``data`` and buffer any incomplete trailing sequence."""
        data = self._held + data
        # The state is the byte ranges still expected. Every lead byte resets it, so only the last three bytes matter.
        expected_ranges, n_pending = (), 0
        for byte in data[-3:]:
            if (
                expected_ranges
                and expected_ranges[0][0] <= byte <= expected_ranges[0][1]
            ):
                expected_ranges = expected_ranges[1:]
                n_pending = n_pending + 1
            else:
                expected_ranges = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                n_pending = 1
        n_complete = len(data) - n_pending if expected_ranges else len(data)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer at the end of the stream. An incomplete character becomes U+FFFD."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
