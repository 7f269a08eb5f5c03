"""Incremental loads with Structured Streaming.

Reports can arrive years late and be revised at any time, so no watermark or state store is used.
Instead, the target table holds the state: each row stores its precedence, and a merge keeps the
highest-precedence row per key. Results are therefore unaffected by order, batching or replays.
"""
