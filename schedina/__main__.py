import sys

from schedina.cli import main

sys.exit(main())
