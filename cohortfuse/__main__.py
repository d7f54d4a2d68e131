from cohortfuse.cli import main

main()
