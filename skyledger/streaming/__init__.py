"""Structured Streaming jobs that update published tables as feed files arrive in an input directory.

Each micro-batch commits its changes atomically with its batch ID, so replaying a batch after a restart
is a no-op. No stream uses a watermark: sold seats never expire, and duplicates and late requests must
be handled no matter how late they arrive.
"""
