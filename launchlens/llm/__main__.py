import sys

from launchlens.llm.cli import main

sys.exit(main())
