import sys

from jobatlas.cli import main

sys.exit(main())
