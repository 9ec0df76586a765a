import sys

from hearthbook.cli import main

sys.exit(main())
