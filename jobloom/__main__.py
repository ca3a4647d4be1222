import sys

from jobloom.cli import main

sys.exit(main())
