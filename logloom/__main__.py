"""``python -m logloom JOB INPUT PREFIX`` runs one of the report jobs."""

import sys

from logloom.plans.jobs import main

sys.exit(main())
