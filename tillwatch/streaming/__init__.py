"""Structured Streaming jobs that keep warehouse tables current as sales files arrive."""
