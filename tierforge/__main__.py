import sys

from tierforge.cli import main

sys.exit(main())
