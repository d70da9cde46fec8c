"""``python -m trendcast forecast|explore ...``: the jobs' command line."""

from trendcast.plans.jobs import main

main()
