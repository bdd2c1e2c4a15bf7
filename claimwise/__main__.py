from claimwise.cli import main

main()
