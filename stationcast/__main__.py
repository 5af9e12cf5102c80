"""Run a job: `python -m stationcast <job> ...`, or pass this file to `spark-submit`."""

from stationcast.cli import main

if __name__ == "__main__":
    main()
