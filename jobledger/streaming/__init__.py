"""Structured Streaming jobs that update warehouse tables as files arrive.

Late data is never dropped, so none of the jobs uses a watermark. Results do not depend on arrival
order, batch boundaries or restarts.
"""
