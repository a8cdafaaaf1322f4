"""Change-feed jobs, each with a batch form and a Structured Streaming form."""
