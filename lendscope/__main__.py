from lendscope.cli import main

raise SystemExit(main())
