import sys

from launchlens.cli import main

sys.exit(main())
