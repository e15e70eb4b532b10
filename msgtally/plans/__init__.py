"""Ready-to-run jobs: batch jobs, streaming jobs over tables, and live flows
against a queue."""
